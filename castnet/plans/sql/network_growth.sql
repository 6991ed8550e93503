WITH dated AS (
    SELECT url, CAST(date_trunc('month', upload_day) AS DATE) AS upload_month
    FROM current_videos WHERE upload_day IS NOT NULL
), activity AS (
    SELECT upload_month, a.slug <> b.slug AS is_tie,
           upload_month = min(upload_month) OVER (PARTITION BY a.slug, b.slug) AS is_new
    FROM dated JOIN credits a USING (url) JOIN credits b USING (url)
    WHERE a.slug <= b.slug
    GROUP BY upload_month, a.slug, b.slug
), months AS (
    SELECT upload_month, videos,
           count(*) FILTER (NOT is_tie) AS active_performers, count(*) FILTER (is_tie) AS active_ties,
           count(*) FILTER (is_new AND NOT is_tie) AS new_performers,
           count(*) FILTER (is_new AND is_tie) AS new_ties
    FROM (SELECT upload_month, count(*) AS videos FROM dated GROUP BY upload_month)
    LEFT JOIN activity USING (upload_month)
    GROUP BY upload_month, videos
)
SELECT *, CAST(sum(new_performers) OVER (ORDER BY upload_month) AS BIGINT) AS total_performers,
       CAST(sum(new_ties) OVER (ORDER BY upload_month) AS BIGINT) AS total_ties
FROM months
