WITH
-- include: screened_records
files AS (SELECT DISTINCT file_id FROM csv_line WHERE dataset = 'scope_emissions')
SELECT file_id, count(j.line_no) AS records, count(reason) AS rejected,
       count(j.line_no) - count(reason) - count(e.scope) AS out_of_contract,
       count(e.scope) AS loaded, sum(co2e_mt_million) AS loaded_co2e
FROM files
LEFT JOIN (FROM screened WHERE dataset = 'scope_emissions') j USING (file_id)
LEFT JOIN valid_emissions e USING (file_id, line_no)
GROUP BY file_id
