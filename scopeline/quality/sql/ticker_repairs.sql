WITH uses(table_name, ticker) AS (
    SELECT 'company', ticker FROM company
    UNION ALL SELECT 'pillar_score', ticker FROM pillar_score
    UNION ALL SELECT 'scope_emissions', ticker FROM scope_emissions
    UNION ALL SELECT 'supplier_audit', ticker FROM supplier_audit
    UNION ALL SELECT 'risk_matrix', ticker FROM risk_matrix
    UNION ALL SELECT 'opportunity', ticker FROM opportunity
),
spelled AS (
    SELECT table_name, ticker, count(*) AS row_count,
           translate(trim(ticker, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
    FROM uses WHERE ticker IS NOT NULL GROUP BY table_name, ticker
)
SELECT f.table_name, f.ticker, f.row_count, count(c.ticker) AS candidates,
       if(count(c.ticker) = 1, min(c.ticker), NULL) AS suggested_ticker
FROM spelled f LEFT JOIN spelled c ON c.table_name = 'company' AND c.spelling = f.spelling
WHERE f.ticker NOT IN (SELECT ticker FROM company)
GROUP BY 1, 2, 3
