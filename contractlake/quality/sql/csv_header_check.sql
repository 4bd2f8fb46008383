WITH compared AS (
    SELECT file_id, dataset,
           list_filter(declared, lambda name: list_contains(header, name) IS NOT TRUE) AS missing,
           list_filter(list_distinct(header), lambda name: NOT list_contains(declared, name)) AS extra
    FROM csv_files
    JOIN {declared_columns} USING (dataset)
    LEFT JOIN (SELECT file_id, header FROM {upload_lines} WHERE line_no = 1) USING (file_id)
)
SELECT file_id, dataset,
       nullif(array_to_string(list_sort(missing), ','), '') AS missing_columns,
       nullif(array_to_string(list_sort(extra), ','), '') AS extra_columns,
       len(missing) = 0 AS header_valid
FROM compared
