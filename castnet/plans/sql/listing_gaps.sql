WITH present AS (
    SELECT DISTINCT regexp_replace(url, '[?&]page=\d+$', '') AS listing,
           TRY_CAST(regexp_extract(url, '[?&]page=([1-9]\d*)$', 1) AS INTEGER) AS page_num
    FROM kinded_captures
    WHERE html IS NOT NULL
      AND page_kind IN ('performer_listing', 'performer_videos', 'video_listing', 'album_listing')
)
SELECT listing, previous + 1 AS first_missing, page_num - 1 AS last_missing,
       page_num - previous - 1 AS missing_pages
FROM (
    SELECT *, lag(page_num, 1, 0) OVER (PARTITION BY listing ORDER BY page_num) AS previous
    FROM present WHERE page_num IS NOT NULL
)
WHERE page_num - previous > 1
