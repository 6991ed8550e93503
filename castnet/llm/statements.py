"""DuckDB reference SQL for some of the queries, used to cross-check results on small datasets."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS pos
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM words QUALIFY pos <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT src, dst
    FROM common JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common.n >= 85 * (a.n + b.n - common.n)
), degrees AS (
    SELECT src AS doc_id, count(*) AS n_links FROM links WHERE src <> dst GROUP BY 1
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, coalesce(n_links, 0) AS n_links
FROM reached JOIN sizes USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY 1, 2, 4
"""

REPEATED_PASSAGES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS pos
    FROM worded
), windows AS (
    SELECT doc_id, pos, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM words QUALIFY pos <= n - 12
), repeated AS (
    SELECT doc_id, pos FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(pos, pos + 13)) AS pos, true AS gone FROM repeated
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY pos) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN (words LEFT JOIN removed USING (doc_id, pos)) USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), windows AS (
    SELECT id::VARCHAR AS item, words[pos : pos + 9] AS phrase
    FROM worded, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts (pos)
    WHERE is_item AND len(words) > 0
), words AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS pos
    FROM worded WHERE NOT is_item
), ahead AS (
    SELECT id, pos, list(word) OVER (
        PARTITION BY id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS coming
    FROM words
), found AS (
    SELECT id, item, unnest(range(pos, pos + size)) AS hit
    FROM (SELECT id, pos, size, coming[1 : size] AS phrase
          FROM ahead JOIN (SELECT DISTINCT len(phrase) AS size FROM windows) ON size <= len(coming))
    JOIN windows USING (phrase)
), hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM found GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(list_count(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
"""
