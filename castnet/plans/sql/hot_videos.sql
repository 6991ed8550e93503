WITH counted AS (
    SELECT *, epoch_us(scraped_at) AS micros FROM video_records
    WHERE url IS NOT NULL AND accurate_views IS NOT NULL
), newest AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, record_id DESC) = 1
), gains AS (
    SELECT url, b.categories, b.accurate_views - a.accurate_views AS view_gain,
           (b.accurate_views - a.accurate_views) * 864e8 / (b.micros - a.micros) AS views_per_day
    FROM counted a JOIN newest b USING (url)
    WHERE b.micros - a.micros >= 86400000000
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY a.scraped_at DESC, a.record_id DESC) = 1
), labelled AS (
    SELECT DISTINCT url, view_gain, views_per_day,
           lower(regexp_replace(unnest(categories), '^[\s\x0b\x{85}\pZ]+|[\s\x0b\x{85}\pZ]+$', '', 'g')) AS category
    FROM gains
)
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY views_per_day DESC, url) AS INTEGER) AS seq,
       url, view_gain, views_per_day
FROM labelled WHERE category <> ''
QUALIFY seq <= 10
