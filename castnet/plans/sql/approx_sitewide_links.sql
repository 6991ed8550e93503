SELECT href, count(*) AS link_count, (SELECT count(href) FROM link_records) AS total_links
FROM link_records
WHERE href IS NOT NULL
GROUP BY href
HAVING count(*) * 500 >= (SELECT count(href) FROM link_records)
