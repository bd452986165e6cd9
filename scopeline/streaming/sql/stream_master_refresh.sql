WITH
companies AS (FROM company),
emissions AS (FROM scope_emissions),
scores AS (FROM pillar_score),
audits AS (FROM supplier_audit),
-- include: master_rows
result AS (FROM master)
FROM result
