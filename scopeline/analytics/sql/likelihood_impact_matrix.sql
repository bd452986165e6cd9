WITH squares AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS impact
    FROM (SELECT DISTINCT reporting_year, unnest([1, 2, 3, 4, 5]) AS likelihood FROM risk_matrix)
)
SELECT reporting_year, likelihood, impact, count(risk_id) AS risks, count(DISTINCT ticker) AS companies,
       likelihood * impact >= 18 AS hotspot
FROM squares LEFT JOIN risk_matrix USING (reporting_year, likelihood, impact) GROUP BY 1, 2, 3
