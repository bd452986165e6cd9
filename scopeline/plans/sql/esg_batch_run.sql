WITH
-- include: screened_records
companies AS (FROM new_company),
emissions AS (FROM valid_emissions),
scores AS (FROM new_scores),
audits AS (FROM new_audits),
-- include: master_rows
result AS (FROM master)
FROM result
