WITH compared AS (
    SELECT 'yield' AS dataset, file_id, known.fecha_cosecha IS NOT NULL AS is_known,
           (sent.cultivo, sent.kg_ha, sent.area)
               IS NOT DISTINCT FROM (known.cultivo, known.rinde_kg_ha, known.superficie_ha) AS agrees
    FROM {judged_yield} AS sent
    LEFT JOIN {clean_yield} AS known
        ON sent.campana = known.campana AND sent.on_day = known.fecha_cosecha
       AND sent.lote IS NOT DISTINCT FROM known.lote
    WHERE source = 'upload' AND NOT malformed AND failed_column IS NULL
    UNION ALL
    SELECT 'weather', file_id, known.fecha IS NOT NULL,
           (high, low, rain, humidity) IS NOT DISTINCT FROM
               (known.temp_max, known.temp_min, known.precipitacion_mm, known.humedad_pct)
    FROM {judged_weather} AS sent
    LEFT JOIN {clean_weather} AS known
        ON sent.on_day = known.fecha AND sent.lote IS NOT DISTINCT FROM known.lote
    WHERE source = 'upload' AND NOT malformed AND failed_column IS NULL
    UNION ALL
    SELECT dataset, file_id, NULL, NULL FROM csv_files WHERE dataset IN ('yield', 'weather')
)
SELECT dataset, file_id,
       count(*) FILTER (NOT is_known) AS new_records,
       count(*) FILTER (is_known AND agrees) AS confirming_records,
       count(*) FILTER (is_known AND NOT agrees) AS conflicting_records
FROM compared
GROUP BY ALL
