SELECT url,
       CASE substr(url, 25, 1) WHEN 'w' THEN 'video' WHEN 'a' THEN 'album' ELSE 'preview' END AS page_kind,
       count(DISTINCT page_url) AS linking_pages,
       min(scraped_at) AS first_seen,
       (SELECT count(DISTINCT page_id) FROM captures WHERE captures.url = absolute_links.url) AS failed_fetches
FROM absolute_links
WHERE regexp_matches(url, '^https://catalog\.example/(watch\.php\?key=|album/|photo/)')
  AND url NOT IN (SELECT url FROM captures WHERE html IS NOT NULL)
GROUP BY url
