SELECT record_id, url,
       if(regexp_matches(href, '/(star|model)/'), string_split(href, '/')[-1], NULL) AS slug,
       CASE WHEN contains(href, '/star/') THEN 'star' WHEN contains(href, '/model/') THEN 'model' END AS profile_type
FROM absolute_links
WHERE href IS NOT NULL
