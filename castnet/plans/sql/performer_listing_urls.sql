SELECT *, concat('https://catalog.example/performers?', 'o=' || sort_code || '&', 'page=', page_num) AS url
FROM (
    SELECT request_id, page_num, CASE
        WHEN contains(sort_text, 'view') THEN 'mv' WHEN contains(sort_text, 'trend') THEN 't'
        WHEN contains(sort_text, 'subs') THEN 'ms' WHEN contains(sort_text, 'alpha') THEN 'a'
        WHEN contains(sort_text, 'videos') THEN 'nv' WHEN contains(sort_text, 'random') THEN 'r'
        END AS sort_code
    FROM requests JOIN request_pages USING (request_id)
    WHERE kind = 'performers'
)
