SELECT file_id, dataset,
       first_value(file_id) OVER (
           PARTITION BY dataset, content ORDER BY received_at, file_id
       ) AS first_file_id,
       count(*) OVER (PARTITION BY dataset, content) AS uploads
FROM csv_files
WHERE content <> ''
QUALIFY file_id <> first_file_id
