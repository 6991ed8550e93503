WITH tokens AS (
    SELECT DISTINCT record_id, unnest(['views', 'likes']) AS field,
           regexp_extract(unnest([views_text, likes]), '[^\s\x0b\x{85}\pZ]+') AS token,
           replace(regexp_replace(accurate_likes, '^[\s\x0b\x{85}\pZ]+|[\s\x0b\x{85}\pZ]+$', '', 'g'), ',', '') AS exact
    FROM video_records
), counts AS (
    -- Scaling by a power of ten moves the decimal point, which can be done on the text.
    SELECT *, TRY_CAST(CASE
        WHEN regexp_full_match(token, '[+-]?\d+') THEN token
        WHEN regexp_full_match(token, '\d+(\.\d+)?[KMB]')
        THEN regexp_extract(token, '\d+')
             || left(regexp_extract(token, '\.(\d+)', 1) || '000000000', 3 * strpos('KMB', right(token, 1)))
        END AS BIGINT) AS amount
    FROM tokens
)
SELECT record_id,
       max(amount) FILTER (field = 'views' AND token NOT LIKE '%K') AS shown_views,
       max(amount) FILTER (field = 'views') AS shown_views_k,
       max(amount) FILTER (field = 'likes') AS shown_likes_k,
       max(TRY_CAST(exact AS BIGINT)) FILTER (regexp_full_match(exact, '[+-]?\d+')) AS exact_likes
FROM counts GROUP BY record_id
