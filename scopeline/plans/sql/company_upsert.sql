WITH
-- include: screened_records
same AS (FROM new_company INTERSECT FROM company)
SELECT *, CASE WHEN ticker IN (SELECT ticker FROM same) THEN 'unchanged'
               WHEN ticker IN (SELECT ticker FROM company) THEN 'updated' ELSE 'inserted' END AS action
FROM new_company
UNION ALL
SELECT *, 'kept' FROM company ANTI JOIN new_company USING (ticker)
