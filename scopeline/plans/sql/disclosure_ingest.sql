WITH
-- include: usable_disclosures
last_filings AS (
    FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY ticker, facility_id, reporting_year, scope ORDER BY filed_at DESC, disclosure_id DESC) = 1
)
SELECT ticker, reporting_year, scope, count(*) AS facilities, sum(co2e) AS co2e_mt_million,
       min(if(lower(trim(assurance, ' ')) = 'third-party', 1, 0)) AS third_party_verified
FROM last_filings WHERE NOT withdrawn GROUP BY ALL
