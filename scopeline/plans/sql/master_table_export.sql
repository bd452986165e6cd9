WITH
companies AS (FROM company),
emissions AS (FROM scope_emissions),
scores AS (FROM pillar_score),
audits AS (FROM supplier_audit),
-- include: master_rows
exported AS (
    SELECT * REPLACE (nullif(ticker, '') AS ticker, nullif(name, '') AS name, nullif(hq_city, '') AS hq_city)
    FROM master
)
FROM exported
