WITH stated AS (
    FROM disclosure_feed
    WHERE ticker IS NOT NULL AND facility_id IS NOT NULL AND reporting_year IS NOT NULL AND scope IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, facility_id, reporting_year, scope, provider ORDER BY filed_at DESC, disclosure_id DESC) = 1
)
SELECT ticker, facility_id, reporting_year, scope, count(*) AS providers, min(amount * factor) AS low_co2e,
       max(amount * factor) AS high_co2e, (high_co2e - low_co2e) / low_co2e * 100 AS gap_pct
FROM stated s JOIN unit_factor u ON u.unit = trim(s.unit, ' ')
WHERE NOT withdrawn AND amount > 0
GROUP BY 1, 2, 3, 4 HAVING providers > 1 AND low_co2e > 0 AND gap_pct > 5
