WITH links AS (
    SELECT DISTINCT string_split(page_url, '/')[5] AS slug, url
    FROM absolute_links
    WHERE regexp_full_match(page_url, 'https://catalog\.example/(star|model)/[^/]+/videos\?page=[1-9]\d*')
      AND href LIKE '/watch.%'
)
SELECT links.slug, count(*) AS linked, count(credits.url) AS confirmed,
       count(v.url) - count(credits.url) AS not_in_cast, count(*) - count(v.url) AS unknown_videos,
       (SELECT count(*) FROM credits c ANTI JOIN links l USING (slug, url) WHERE c.slug = links.slug) AS not_linked
FROM links
LEFT JOIN current_videos v ON v.url = links.url
LEFT JOIN credits ON credits.url = links.url AND credits.slug = links.slug
GROUP BY links.slug
