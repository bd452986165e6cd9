SELECT disclosure_id, ticker, facility_id, reporting_year, scope, provider, amount, unit, withdrawn,
       (row_number() OVER w)::INTEGER AS version, filed_at AS valid_from, lead(filed_at) OVER w AS valid_to,
       valid_to IS NULL AND NOT withdrawn AS is_current
FROM (SELECT DISTINCT * FROM disclosure_feed)
WHERE ticker IS NOT NULL AND facility_id IS NOT NULL AND reporting_year IS NOT NULL AND scope IS NOT NULL
WINDOW w AS (PARTITION BY ticker, facility_id, reporting_year, scope ORDER BY filed_at, disclosure_id)
