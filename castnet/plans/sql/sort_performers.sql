SELECT sort_option,
       CAST(row_number() OVER (PARTITION BY sort_option ORDER BY
           if(sort_option = 'rank', site_rank, NULL) NULLS LAST,
           CASE sort_option WHEN 'view' THEN view_count WHEN 'videos' THEN video_count END DESC NULLS LAST,
           slug) AS INTEGER) AS seq,
       slug, site_rank, view_count, video_count
FROM (SELECT *, unnest(['rank', 'view', 'videos', 'alpha']) AS sort_option FROM current_performers)
QUALIFY seq <= 100
