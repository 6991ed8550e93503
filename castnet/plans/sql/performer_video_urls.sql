SELECT lookup_id,
       if(error IS NULL, 'https://catalog.example/' || kind || '/' || slug || '/videos', NULL) AS list_url,
       error
FROM (
    SELECT *, lower(coalesce(profile_type, 'star')) AS kind,
           CASE WHEN slug IS NULL OR slug = '' THEN 'bad_name'
                WHEN lower(profile_type) NOT IN ('star', 'model') THEN 'bad_type' END AS error
    FROM performer_lookups
)
