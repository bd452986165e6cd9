WITH backing AS (
    SELECT ticker, reporting_year, 'scope' || scope AS figure, nullif(source_disclosure, '') AS source,
           third_party_verified = 1 AS assured, co2e_mt_million
    FROM scope_emissions WHERE scope BETWEEN 1 AND 3
    UNION ALL
    SELECT ticker, reporting_year, 'composite', nullif(source, ''),
           translate(trim(assurance, ' '), 'THIRDPAY', 'thirdpay') = 'third-party', NULL
    FROM pillar_score SEMI JOIN scope_emissions USING (ticker, reporting_year) WHERE composite IS NOT NULL
)
SELECT ticker, reporting_year, figure, source, count(*) AS source_rows, count(*) FILTER (WHERE assured) AS assured_rows,
       sum(co2e_mt_million) AS co2e_mt_million,
       count(source) OVER (PARTITION BY ticker, reporting_year, figure) AS figure_sources
FROM backing SEMI JOIN company USING (ticker) GROUP BY ticker, reporting_year, figure, source
