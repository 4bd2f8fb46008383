WITH cells AS (
    SELECT file_id, column_no::INT AS column_no, header[column_no] AS column_name,
           CASE WHEN line_no > 1 THEN fields[column_no] END AS cell
    FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM {upload_lines})
)
SELECT file_id, column_no, column_name, count(cell) AS filled_values,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d{1,18}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, 'NaN|\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'))
            THEN 'double'
            WHEN count(cell) = count(*) FILTER (
                len(cell) = 10 AND TRY_CAST(cell AS DATE)::VARCHAR = cell
            ) THEN 'date'
            ELSE 'string' END AS inferred_type
FROM cells
GROUP BY file_id, column_no, column_name
