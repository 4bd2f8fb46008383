WITH headers AS (
    SELECT file_id, any_value(header) AS header, count(*) - 1 AS records
    FROM {upload_lines}
    GROUP BY file_id
), checks AS (
    SELECT file_id, bool_or(malformed) AS malformed, max(len(faults)) > 0 AS invalid,
           count(rinde_kg_ha) < 0.95 * count(*) AS too_empty,
           count(DISTINCT (campana, lote, fecha_cosecha)) < count(*) AS repeats,
           bool_or(out_of_range) AS out_of_range
    FROM {judged_yield}
    WHERE source = 'upload'
    GROUP BY file_id
    UNION ALL
    SELECT file_id, bool_or(malformed), max(len(faults)) > 0,
           least(count(temp_max), count(temp_min), count(precipitacion_mm), count(humedad_pct))
               < 0.9 * count(*),
           count(DISTINCT (fecha, lote)) < count(*),
           bool_or(out_of_range)
    FROM {judged_weather}
    WHERE source = 'upload'
    GROUP BY file_id
)
SELECT file_id, coalesce(records, 0) AS record_count,
       CASE WHEN declared IS NULL THEN 'unknown_dataset'
            WHEN header IS NULL OR NOT list_has_all(header, declared) THEN 'missing_columns'
            WHEN malformed THEN 'malformed'
            WHEN invalid THEN 'invalid_records'
            WHEN too_empty THEN 'null_percentage'
            WHEN repeats THEN 'unique_keys'
            WHEN out_of_range THEN 'date_range'
            ELSE 'accepted' END AS verdict
FROM csv_files
LEFT JOIN {declared_columns} USING (dataset)
LEFT JOIN headers USING (file_id)
LEFT JOIN checks USING (file_id)
