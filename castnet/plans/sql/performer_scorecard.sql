WITH favourites AS (
    SELECT slug, category FROM credits JOIN video_categories USING (url) GROUP BY slug, category
    QUALIFY row_number() OVER (PARTITION BY slug ORDER BY count(*) DESC, category) = 1
)
SELECT slug, video_count AS claimed_videos, count(v.url) AS videos,
       CAST(coalesce(sum(accurate_views), 0) AS BIGINT) AS total_views,
       median(CAST(accurate_views AS DOUBLE)) AS median_views,
       min(upload_day) AS first_upload, max(upload_day) AS last_upload,
       count(DISTINCT author) AS authors, coalesce(degree, 0) AS partners, category AS top_category
FROM current_performers
LEFT JOIN credits USING (slug)
LEFT JOIN current_videos v ON v.url = credits.url
LEFT JOIN degrees USING (slug)
LEFT JOIN favourites USING (slug)
GROUP BY slug, video_count, degree, category
