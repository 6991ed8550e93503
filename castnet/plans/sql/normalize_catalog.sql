SELECT *, relation = 'cast' AND target_key NOT IN (SELECT slug FROM current_performers) AS is_stub
FROM bridges
