SELECT request_id, page_num, facet, sort_code, listing || page_num AS url
FROM video_listings JOIN request_pages USING (request_id)
