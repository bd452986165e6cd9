-- The disclosures that name a valid figure and either withdraw it or can be converted.
usable AS (
    SELECT DISTINCT d.*, d.amount * u.factor AS co2e
    FROM disclosure_feed d LEFT JOIN unit_factor u ON u.unit = trim(d.unit, ' ')
    WHERE ticker IS NOT NULL AND facility_id IS NOT NULL AND scope BETWEEN 1 AND 3
      AND reporting_year BETWEEN 2015 AND 2030 AND (withdrawn OR d.amount * u.factor IS NOT NULL)
),
