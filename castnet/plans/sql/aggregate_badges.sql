SELECT slug, bool_or(verified) AS verified, bool_or(trophy) AS trophy
FROM performer_records WHERE slug <> '' GROUP BY slug
