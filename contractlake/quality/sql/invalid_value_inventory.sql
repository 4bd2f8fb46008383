WITH offences AS (
    SELECT 'yield' AS dataset, lote,
           [campana, lote, cultivo, rinde_kg_ha, superficie_ha, fecha_cosecha] AS cells,
           unnest(faults || [CASE WHEN out_of_range THEN 'date_range:fecha_cosecha' END]) AS fault
    FROM {judged_yield} WHERE source = 'extract'
    UNION ALL
    SELECT 'weather', lote, [fecha, lote, temp_max, temp_min, precipitacion_mm, humedad_pct],
           unnest(faults || [CASE WHEN out_of_range THEN 'date_range:fecha' END])
    FROM {judged_weather} WHERE source = 'extract'
)
SELECT dataset, split_part(fault, ':', 2) AS column_name,
       cells[list_position(declared, split_part(fault, ':', 2))] AS bad_value,
       split_part(fault, ':', 1) AS rule_name,
       count(*) AS row_count, count(DISTINCT lote) AS lot_count
FROM offences
JOIN {declared_columns} USING (dataset)
WHERE fault NOT LIKE 'unexpected_nulls:%'
GROUP BY ALL
