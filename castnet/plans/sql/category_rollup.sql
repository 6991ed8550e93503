WITH labelled AS (
    SELECT url, category, CAST(year(upload_day) AS INTEGER) AS upload_year
    FROM current_videos LEFT JOIN video_categories USING (url)
), memberships AS (
    SELECT 'category_year' AS grain, * FROM labelled
    UNION SELECT 'category', url, category, NULL FROM labelled
    UNION SELECT 'year', url, NULL, upload_year FROM labelled
    UNION SELECT 'total', url, NULL, NULL FROM labelled
)
SELECT grain, category, upload_year, count(*) AS videos,
       count(*) FILTER (production = 'professional') AS professional_videos,
       CAST(coalesce(sum(accurate_views), 0) AS BIGINT) AS total_views,
       avg(duration_seconds) AS mean_seconds
FROM memberships JOIN current_videos USING (url)
GROUP BY grain, category, upload_year
