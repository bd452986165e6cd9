WITH
-- include: screened_records
loaded AS (FROM new_company)
FROM loaded
