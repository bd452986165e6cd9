WITH
-- include: screened_records
loaded AS (
    SELECT file_id, line_no, row_number() OVER (ORDER BY file_id, line_no) AS em_id, * EXCLUDE (file_id, line_no)
    FROM new_emissions
)
FROM loaded
