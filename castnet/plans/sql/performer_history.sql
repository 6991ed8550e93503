WITH seen AS (
    SELECT * FROM performer_records WHERE slug <> ''
    QUALIFY row_number() OVER (PARTITION BY slug, scraped_at ORDER BY record_id DESC) = 1
), changes AS (
    SELECT *, profile_type IS DISTINCT FROM lag(profile_type) OVER w
              OR verified IS DISTINCT FROM lag(verified) OVER w
              OR trophy IS DISTINCT FROM lag(trophy) OVER w AS changed
    FROM seen WINDOW w AS (PARTITION BY slug ORDER BY scraped_at)
), runs AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY slug ORDER BY scraped_at) AS run FROM changes
)
SELECT slug, min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER (PARTITION BY slug ORDER BY run) AS valid_to,
       profile_type, verified, trophy, count(*) AS sightings, min(site_rank) AS best_rank
FROM runs GROUP BY slug, run, profile_type, verified, trophy
