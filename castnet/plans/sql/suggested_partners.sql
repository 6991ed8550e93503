SELECT a.src AS slug,
       CAST(row_number() OVER (PARTITION BY a.src ORDER BY count(*) DESC, b.src) AS INTEGER) AS seq,
       b.src AS candidate, count(*) AS mutual_partners
FROM arcs a JOIN arcs b ON a.dst = b.dst AND a.src <> b.src
ANTI JOIN arcs tied ON tied.src = a.src AND tied.dst = b.src
WHERE a.weight >= 2 AND b.weight >= 2
GROUP BY a.src, b.src
QUALIFY seq <= 5
