SELECT v.record_id, v.url, v.scraped_at, c.rating, c.scraped_at AS rated_at
FROM (SELECT DISTINCT record_id, url, scraped_at FROM video_records WHERE url IS NOT NULL) v
ASOF LEFT JOIN (
    SELECT url, scraped_at, arg_max(rating, record_id) AS rating
    FROM card_records WHERE rating IS NOT NULL GROUP BY url, scraped_at
) c ON c.url = v.url AND v.scraped_at >= c.scraped_at
