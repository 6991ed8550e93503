WITH shown AS (
    SELECT *, TRY_CAST(regexp_extract(listing_url, 'page=([1-9]\d*)$', 1) AS INTEGER) AS page_num
    FROM card_records
    QUALIFY row_number() OVER (PARTITION BY listing_url, pos ORDER BY scraped_at DESC, record_id DESC) = 1
)
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY page_num, pos) AS INTEGER) AS seq,
       page_num, pos, url, title, rating, duration, img_url
FROM video_listings JOIN shown ON listing = regexp_replace(listing_url, '\d+$', '')
WHERE page_num BETWEEN first_page AND coalesce(last_page, page_num)
  AND url || title || rating || duration || img_url IS NOT NULL
QUALIFY infinity OR seq <= wanted
