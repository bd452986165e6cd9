SELECT name, hq_city, composite, reporting_year
FROM (FROM pillar_score QUALIFY reporting_year = max(reporting_year) OVER ()) JOIN company USING (ticker)
