SELECT url, page_kind,
       first(page_id ORDER BY fetched_at DESC, page_id DESC) FILTER (html IS NOT NULL) AS page_id,
       max(fetched_at) FILTER (html IS NOT NULL) AS fetched_at,
       count(*) AS fetches, count(*) - count(html) AS failures, count(DISTINCT html) AS variants
FROM kinded_captures
GROUP BY url, page_kind
