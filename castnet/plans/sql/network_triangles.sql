WITH corners AS (
    SELECT a.src AS slug, count(*) AS triangles
    FROM arcs a JOIN arcs b ON b.src = a.src AND a.dst < b.dst
    JOIN arcs c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY a.src
)
SELECT slug, degree, coalesce(triangles, 0) AS triangles,
       coalesce(2 * triangles / nullif(degree * (degree - 1), 0), 0) AS clustering
FROM degrees LEFT JOIN corners USING (slug)
