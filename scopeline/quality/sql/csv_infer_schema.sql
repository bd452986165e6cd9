WITH
-- include: split_lines
headers AS (FROM line_fields WHERE line_no = 1),
records AS (FROM line_fields WHERE line_no > 1)
SELECT dataset, file_id, place::INTEGER AS column_no, h.field AS column_name,
       CASE WHEN count(r.field) = 0 THEN 'unknown'
            WHEN bool_and(r.is_integer) THEN 'integer'
            WHEN bool_and(r.is_decimal OR r.is_integer) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(r.field) AS filled_fields, count(r.line_no) - count(r.field) AS empty_fields
FROM headers h LEFT JOIN records r USING (dataset, file_id, width, place)
GROUP BY dataset, file_id, place, h.field
