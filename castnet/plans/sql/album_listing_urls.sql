SELECT request_id, page_num, concat(
    'https://catalog.example/albums/',
    array_to_string(list_filter(words, lambda w: w IN ('nature', 'city', 'sport', 'music', 'misc')), '-'),
    '?search=',
    replace(url_encode(array_to_string(list_transform(
        list_filter(words, lambda w: w NOT IN ('nature', 'city', 'sport', 'music', 'misc')),
        lambda w: w || ' '), '')), '%20', '+'),
    '&page=', page_num) AS url
FROM requests JOIN request_pages USING (request_id)
WHERE kind = 'photos'
