WITH vertices AS (
    SELECT slug, degree, profile_type FROM degrees LEFT JOIN current_performers USING (slug)
), ends AS (
    SELECT a.degree AS x, b.degree AS y, a.profile_type = b.profile_type AS alike
    FROM arcs JOIN vertices a ON a.slug = src JOIN vertices b ON b.slug = dst
)
SELECT count(*) AS performers,
       (SELECT count(*) // 2 FROM arcs) AS tie_count,
       count(*) FILTER (degree = 0) AS isolated,
       sum(degree) / nullif(count(*) * (count(*) - 1), 0) AS density,
       max(degree) AS max_degree,
       (SELECT if(min(x) < max(x), corr(x, y), NULL) FROM ends) AS assortativity,
       (SELECT avg(CAST(alike AS INTEGER)) FROM ends) AS same_type_share
FROM vertices
