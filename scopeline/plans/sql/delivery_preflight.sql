WITH
-- include: screened_records
compared AS (
    SELECT 'company' AS dataset, * FROM (FROM filed_company UNION ALL BY NAME FROM company)
    UNION ALL BY NAME SELECT 'pillar_score' AS dataset, * FROM (FROM filed_scores UNION ALL BY NAME FROM pillar_score)
    UNION ALL BY NAME SELECT 'scope_emissions' AS dataset, * FROM (FROM new_emissions UNION ALL BY NAME FROM scope_emissions)
    UNION ALL BY NAME SELECT 'supplier_audit' AS dataset, * FROM (FROM filed_audits UNION ALL BY NAME FROM supplier_audit)
),
changed AS (
    SELECT dataset, unnest(files) AS file_id FROM (
        SELECT * EXCLUDE (file_id, line_no, score_id, em_id, audit_id), list(file_id) AS files
        FROM compared GROUP BY ALL HAVING count(file_id) = count(*)
    )
),
findings AS (
    SELECT DISTINCT dataset, file_id, 'file' AS kind FROM csv_line
    UNION ALL SELECT dataset, file_id, if(reason IS NULL, 'accepted', 'rejected') FROM screened
    UNION ALL SELECT dataset, file_id, 'changed' FROM changed
    UNION ALL SELECT 'scope_emissions', file_id, 'broken' FROM new_emissions ANTI JOIN valid_emissions USING (file_id, line_no)
    UNION ALL
    SELECT dataset, file_id, 'text' FROM line_fields SEMI JOIN (FROM line_fields WHERE line_no = 1) USING (dataset, file_id, width)
    WHERE line_no > 1 AND field IS NOT NULL AND NOT is_decimal GROUP BY dataset, file_id, place
)
SELECT dataset, file_id, count(*) FILTER (kind IN ('accepted', 'rejected')) AS records,
       count(*) FILTER (kind = 'rejected') AS rejected, count(*) FILTER (kind = 'broken') AS out_of_contract,
       count(*) FILTER (kind = 'changed') AS changed, (count(*) FILTER (kind = 'text'))::INTEGER AS text_columns,
       CASE WHEN records = 0 THEN 'empty' WHEN rejected = records THEN 'refused'
            WHEN rejected + out_of_contract > 0 THEN 'faulty' ELSE 'clean' END AS verdict
FROM findings WHERE dataset IN ('company', 'pillar_score', 'scope_emissions', 'supplier_audit') GROUP BY dataset, file_id
