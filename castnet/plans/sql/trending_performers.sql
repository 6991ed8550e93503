WITH sides AS (
    SELECT *, epoch_us(scraped_at) > (SELECT epoch_us(max(scraped_at)) FROM performer_records) - 720 * 3600000000 AS recent
    FROM performer_records WHERE slug <> '' AND view_count IS NOT NULL
), ends AS (
    SELECT * FROM sides
    QUALIFY row_number() OVER (PARTITION BY slug, recent ORDER BY scraped_at DESC, record_id DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY b.view_count - a.view_count DESC, slug) AS INTEGER) AS seq,
       slug, a.view_count AS views_before, b.view_count AS views_now,
       b.view_count - a.view_count AS view_gain, CAST(a.site_rank AS BIGINT) - b.site_rank AS rank_gain
FROM ends a JOIN ends b USING (slug)
WHERE b.recent AND NOT a.recent
QUALIFY seq <= 100
