SELECT DISTINCT * FROM card_records
WHERE url IS NOT NULL AND title IS NOT NULL AND rating IS NOT NULL
  AND duration IS NOT NULL AND img_url IS NOT NULL
