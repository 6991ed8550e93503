SELECT sort_option,
       CAST(row_number() OVER (PARTITION BY sort_option ORDER BY
           CASE sort_option WHEN 'view' THEN accurate_views WHEN 'rate' THEN rating
                WHEN 'long' THEN duration_seconds ELSE upload_day - DATE '1970-01-01' END DESC NULLS LAST,
           url) AS INTEGER) AS seq,
       url, accurate_views, rating, duration_seconds, upload_day
FROM (SELECT *, unnest(['view', 'rate', 'long', 'new']) AS sort_option FROM rated_videos)
QUALIFY seq <= 100
