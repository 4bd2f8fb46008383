-- Every non-blank line of every uploaded file, split into fields. Line 1 is the header.
WITH files AS (
    SELECT file_id, dataset,
           list_filter(
               regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
               lambda line: NOT regexp_full_match(line, ' *')
           ) AS lines
    FROM csv_files
), lines AS (
    SELECT file_id, dataset, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM files
), split AS (
    SELECT file_id, dataset, line_no,
           list_transform(
               regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
               lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
           ) AS fields
    FROM lines
)
SELECT *, first_value(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS header
FROM split
