WITH standing AS (
    SELECT ticker, reporting_year, naics_code, composite
    FROM pillar_score JOIN company USING (ticker) WHERE composite IS NOT NULL
    QUALIFY score_id = max(score_id) OVER (PARTITION BY ticker, reporting_year)
)
SELECT *, count(*) OVER w AS peers, rank() OVER (w ORDER BY composite DESC) AS industry_rank,
       avg(composite) OVER w AS industry_avg, avg(composite) OVER (PARTITION BY reporting_year) AS overall_avg
FROM standing WINDOW w AS (PARTITION BY reporting_year, naics_code)
