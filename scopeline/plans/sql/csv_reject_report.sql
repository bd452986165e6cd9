WITH
-- include: screened_records
refused AS (FROM screened WHERE reason IS NOT NULL)
SELECT dataset, file_id, line_no, reason, line FROM refused
