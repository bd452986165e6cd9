WITH
-- include: yearly_series
earlier AS (SELECT ticker, scope, reporting_year + 1 AS reporting_year, co2e AS prior_co2e FROM series)
SELECT scope, reporting_year, count(co2e + prior_co2e) AS continuing,
       coalesce(sum(prior_co2e) FILTER (WHERE co2e IS NOT NULL), 0) AS continuing_prior,
       coalesce(sum(co2e) FILTER (WHERE prior_co2e IS NOT NULL), 0) AS continuing_now,
       coalesce(sum(co2e) FILTER (WHERE prior_co2e IS NULL), 0) AS entered,
       coalesce(sum(prior_co2e) FILTER (WHERE co2e IS NULL), 0) AS exited,
       (continuing_now - continuing_prior) / nullif(continuing_prior, 0) * 100 AS like_for_like_pct
FROM series FULL JOIN earlier USING (ticker, scope, reporting_year)
GROUP BY scope, reporting_year HAVING count(co2e) > 0 AND count(prior_co2e) > 0
