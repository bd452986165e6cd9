SELECT ticker, facility_id, reporting_year, scope, disclosure_id, provider, amount, unit, filed_at
FROM disclosure_feed
WHERE ticker IS NOT NULL AND facility_id IS NOT NULL AND reporting_year IS NOT NULL AND scope IS NOT NULL
QUALIFY NOT withdrawn AND row_number() OVER (
    PARTITION BY ticker, facility_id, reporting_year, scope ORDER BY filed_at DESC, disclosure_id DESC) = 1
