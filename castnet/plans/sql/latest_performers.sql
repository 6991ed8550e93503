WITH stars AS (
    SELECT entry_id, json_extract(if(json_valid(payload), payload, NULL), '$.star') AS star
    FROM directory_entries
)
SELECT star ->> '$.star_name' AS star_name, entry_id, star ->> '$.star_url' AS url,
       star ->> '$.gender' AS gender,
       TRY_CAST(regexp_extract(star ->> '$.videos_count_all', '^[+-]?\d+$') AS INTEGER) AS videos_count,
       count(*) OVER (PARTITION BY star ->> '$.star_name') AS entries
FROM stars
WHERE (star ->> '$.star_name') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY star ->> '$.star_name' ORDER BY entry_id DESC) = 1
