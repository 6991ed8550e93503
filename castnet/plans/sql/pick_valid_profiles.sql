SELECT *, url || photo || video_count || view_count || site_rank IS NOT NULL AS is_complete
FROM (
    SELECT slug,
           first(url ORDER BY scraped_at, record_id) FILTER (url IS NOT NULL) AS url,
           first(photo ORDER BY scraped_at, record_id) FILTER (photo LIKE '%.cdn.example/%.jpg') AS photo,
           first(video_count ORDER BY scraped_at, record_id) FILTER (video_count IS NOT NULL) AS video_count,
           first(view_count ORDER BY scraped_at, record_id) FILTER (view_count IS NOT NULL) AS view_count,
           last(site_rank ORDER BY scraped_at, record_id) FILTER (site_rank IS NOT NULL) AS site_rank,
           bool_or(verified) AS verified, bool_or(trophy) AS trophy
    FROM performer_records WHERE slug <> '' GROUP BY slug
)
