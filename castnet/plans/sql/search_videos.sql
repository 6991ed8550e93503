WITH searches AS (
    SELECT *, regexp_extract_all(lower(search_text), '[\pL\pN]+') AS terms
    FROM video_requests WHERE len(words) > 0
), indexed AS (
    SELECT *, regexp_extract_all(lower(concat_ws(
        ' ', title, array_to_string(tags, ' '), array_to_string(categories, ' '))), '[\pL\pN]+') AS tokens
    FROM rated_videos
)
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY
           CASE sort_code WHEN 'mv' THEN accurate_views WHEN 'tr' THEN rating WHEN 'lg' THEN duration_seconds
                WHEN 'mr' THEN upload_day - DATE '1970-01-01' END DESC NULLS LAST,
           url) AS INTEGER) AS seq,
       url, title, count(*) OVER (PARTITION BY request_id) AS total_matches
FROM searches JOIN indexed ON (facet IS NULL OR facet = production) AND list_has_all(tokens, terms)
QUALIFY seq <= wanted
