WITH shared AS (
    SELECT a.src, b.src AS dst, count(*) AS common_partners
    FROM arcs a JOIN arcs b ON a.dst = b.dst AND a.src < b.src
    GROUP BY a.src, b.src
)
SELECT src, dst, common_partners,
       common_partners / (a.degree + b.degree - common_partners) AS jaccard,
       weight IS NOT NULL AS is_tied
FROM shared
JOIN degrees a ON a.slug = src
JOIN degrees b ON b.slug = dst
LEFT JOIN arcs USING (src, dst)
WHERE common_partners >= 3 AND 3 * common_partners >= a.degree + b.degree
