WITH RECURSIVE
duration_texts AS (
    SELECT DISTINCT *,
           regexp_replace(duration, '^[\s\x0b\x{85}\pZ]+|[\s\x0b\x{85}\pZ]+$', '', 'g') AS written
    FROM video_records
),
duration_parts AS (
    SELECT *, list_transform(
        CASE WHEN regexp_full_match(written, '\d+:[0-5]\d') THEN string_split('0:' || written, ':')
             WHEN regexp_full_match(written, '\d+:[0-5]\d:[0-5]\d') THEN string_split(written, ':')
             WHEN regexp_full_match(written, 'PT(\d+H)?(\d+M)?(\d+S)?') AND written <> 'PT'
             THEN [regexp_extract(written, '(\d+)H', 1), regexp_extract(written, '(\d+)M', 1),
                   regexp_extract(written, '(\d+)S', 1)] END,
        lambda part: CAST('0' || part AS DOUBLE)) AS parts
    FROM duration_texts
),
timed_records AS (
    SELECT * EXCLUDE (written, parts),
           TRY_CAST(parts[1] * 3600 + parts[2] * 60 + parts[3] AS INTEGER) AS duration_seconds,
           CASE WHEN regexp_extract(upload_date, '\d{4}-\d\d-\d\d') NOT LIKE '0000%'
                THEN TRY_CAST(regexp_extract(upload_date, '\d{4}-\d\d-\d\d') AS DATE) END AS upload_day
    FROM duration_parts
),
current_videos AS (
    SELECT * FROM timed_records WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, record_id DESC) = 1
),
current_performers AS (
    SELECT * FROM performer_records WHERE slug <> ''
    QUALIFY row_number() OVER (PARTITION BY slug ORDER BY scraped_at DESC, record_id DESC) = 1
),
rated_videos AS (
    SELECT current_videos.*, rating
    FROM current_videos LEFT JOIN (
        SELECT url, rating FROM card_records WHERE rating IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, record_id DESC) = 1
    ) USING (url)
),
list_entries AS (
    SELECT 'cast' AS relation, url, unnest(performers) AS entry,
           generate_subscripts(performers, 1) AS place FROM current_videos
    UNION ALL
    SELECT 'category', url, unnest(categories), generate_subscripts(categories, 1) FROM current_videos
    UNION ALL
    SELECT 'tag', url, unnest(tags), generate_subscripts(tags, 1) FROM current_videos
),
bridges AS (
    SELECT relation, url, target_key, CAST(min(place) - 1 AS INTEGER) AS pos
    FROM (
        SELECT *, CASE relation
            WHEN 'cast' THEN trim(regexp_replace(lower(entry), '[^\pL\pN]+', '-', 'g'), '-')
            ELSE lower(regexp_replace(entry, '^[\s\x0b\x{85}\pZ]+|[\s\x0b\x{85}\pZ]+$', '', 'g'))
            END AS target_key
        FROM list_entries
    )
    WHERE target_key <> ''
    GROUP BY ALL
),
credits AS (SELECT url, target_key AS slug FROM bridges WHERE relation = 'cast'),
video_categories AS (SELECT url, target_key AS category FROM bridges WHERE relation = 'category'),
video_tags AS (SELECT url, target_key AS tag FROM bridges WHERE relation = 'tag'),
all_performers AS (SELECT slug FROM current_performers UNION SELECT slug FROM credits),
arcs AS (
    SELECT a.slug AS src, b.slug AS dst, count(*) AS weight
    FROM credits a JOIN credits b ON a.url = b.url AND a.slug <> b.slug
    GROUP BY ALL
),
degrees AS (
    SELECT slug, count(dst) AS degree
    FROM (SELECT DISTINCT slug FROM credits) LEFT JOIN arcs ON src = slug
    GROUP BY ALL
),
kinded_captures AS (
    SELECT DISTINCT *, CASE
        WHEN url LIKE 'https://catalog.example/performers?%' THEN 'performer_listing'
        WHEN regexp_full_match(url, 'https://catalog\.example/(star|model)/[^/]+/videos\?page=[1-9]\d*')
        THEN 'performer_videos'
        WHEN url LIKE 'https://catalog.example/video?%'
          OR url LIKE 'https://catalog.example/video/search?%' THEN 'video_listing'
        WHEN url LIKE 'https://catalog.example/watch.php?key=%' THEN 'video'
        WHEN url LIKE 'https://catalog.example/albums/%' THEN 'album_listing'
        WHEN url LIKE 'https://catalog.example/album/%' THEN 'album'
        WHEN url LIKE 'https://catalog.example/photo/%' THEN 'preview'
        ELSE 'other' END AS page_kind
    FROM captures
),
absolute_links AS (
    SELECT DISTINCT *,
           if(regexp_matches(href, '^https?://'), href, 'https://catalog.example' || href) AS url
    FROM link_records
),
looked_up_videos AS (
    SELECT lookup_id, CASE
        WHEN contains(url, '/watch.php?key=') THEN url
        WHEN viewkey <> '' THEN 'https://catalog.example/watch.php?key=' || viewkey END AS page_url
    FROM video_lookups
),
requests AS (
    SELECT *, list_filter(coalesce(keywords, []), lambda word: word IS NOT NULL) AS words,
           lower(sort_by) AS sort_text, greatest(coalesce(page, 1), 1) AS first_page,
           greatest(coalesce(quantity, 1), 1) AS wanted
    FROM listing_requests
),
request_pages AS (
    SELECT request_id,
           CAST(unnest(generate_series(first_page, coalesce(last_page, first_page))) AS INTEGER) AS page_num
    FROM requests
),
video_requests AS (
    SELECT *,
           CASE left(list_filter(words, lambda w: w IN ('professional', 'pro', 'homemade', 'home'))[-1], 1)
                WHEN 'p' THEN 'professional' WHEN 'h' THEN 'homemade' END AS facet,
           regexp_replace(coalesce(array_to_string(
               list_filter(words, lambda w: w NOT IN ('professional', 'pro', 'homemade', 'home')), ' '), ''),
               '^[\s\x0b\x{85}\pZ]+|[\s\x0b\x{85}\pZ]+$', '', 'g') AS search_text,
           CASE WHEN len(words) > 0 AND contains(sort_text, 'recent') THEN 'mr'
                WHEN contains(sort_text, 'view') THEN 'mv'
                WHEN contains(sort_text, 'rate') THEN 'tr'
                WHEN len(words) = 0 AND contains(sort_text, 'hot') THEN 'ht'
                WHEN contains(sort_text, 'long') THEN 'lg'
                WHEN len(words) = 0 AND contains(sort_text, 'new') THEN 'cm' END AS sort_code
    FROM requests WHERE kind = 'videos'
),
video_listings AS (
    SELECT *, concat('https://catalog.example/video',
                     if(len(words) > 0, '/search?search=' || replace(url_encode(search_text), '%20', '+') || '&', '?'),
                     'p=' || facet || '&', 'o=' || sort_code || '&', 'page=') AS listing
    FROM video_requests
)
