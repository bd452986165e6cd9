-- The wide table over the relations companies, emissions, scores and audits.
master AS (
    SELECT c.ticker, c.name, c.hq_city, c.sbti_validated, e.reporting_year, e.scope1, e.scope2, e.scope3, e.total_co2e,
           round(e.scope3 * 100 / nullif(e.total_co2e, 0), 1) AS scope3_pct,
           e.pillar_e, e.pillar_s, e.pillar_g, e.composite, e.pass_rate_pct AS supplier_compliance_pct
    FROM (
        SELECT *, scope1 + scope2 + scope3 AS total_co2e
        FROM (
            SELECT ticker, reporting_year,
                   sum(co2e_mt_million) FILTER (WHERE scope = 1) AS scope1,
                   sum(co2e_mt_million) FILTER (WHERE scope = 2) AS scope2,
                   sum(co2e_mt_million) FILTER (WHERE scope = 3) AS scope3
            FROM emissions GROUP BY ALL
        )
        LEFT JOIN scores USING (ticker, reporting_year)
        LEFT JOIN audits USING (ticker, reporting_year)
    ) e
    RIGHT JOIN companies c ON c.ticker = e.ticker
),
