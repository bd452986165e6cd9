WITH first_filings AS (
    SELECT ticker, facility_id, reporting_year, scope, min(filed_at) AS filed_at
    FROM disclosure_feed
    WHERE ticker IS NOT NULL AND facility_id IS NOT NULL AND reporting_year IS NOT NULL AND amount IS NOT NULL
      AND scope BETWEEN 1 AND 3 AND NOT withdrawn
    GROUP BY ALL
)
SELECT ticker, facility_id, reporting_year, count(*)::INTEGER AS scopes_filed, min(filed_at) AS first_filed_at,
       if(count(*) = 3, max(filed_at), NULL) AS completed_at
FROM first_filings GROUP BY ALL
