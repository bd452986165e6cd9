WITH
-- include: yearly_series
points AS (SELECT ticker, scope, reporting_year, ln(co2e) AS y FROM series WHERE co2e > 0)
SELECT ticker, scope, count(*) AS years, max(reporting_year) AS last_year,
       exp(regr_slope(y, reporting_year)) AS yearly_factor,
       exp(avg(y) + regr_slope(y, reporting_year) * (2030 - avg(reporting_year))) AS co2e_2030
FROM points GROUP BY ticker, scope HAVING count(*) >= 3
