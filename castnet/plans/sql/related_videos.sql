SELECT a.url AS seed_url,
       CAST(row_number() OVER (PARTITION BY a.url ORDER BY count(*) DESC, b.url) AS INTEGER) AS seq,
       b.url, CAST(count(*) AS INTEGER) AS score
FROM credits a JOIN credits b ON a.slug = b.slug AND a.url <> b.url
WHERE a.url IN (SELECT page_url FROM looked_up_videos)
GROUP BY a.url, b.url
QUALIFY seq <= 10
