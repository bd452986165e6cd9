SELECT DISTINCT disclosure_id, amount, d.unit, amount * factor AS co2e_mt_million,
       CASE WHEN factor IS NULL THEN 'unknown_unit' WHEN amount IS NULL THEN 'no_amount' ELSE 'ok' END AS status
FROM disclosure_feed d LEFT JOIN unit_factor u ON u.unit = trim(d.unit, ' ')
WHERE NOT withdrawn
