-- One usable weather extract row per key: fewest nulls, then lowest values, nulls last.
SELECT * EXCLUDE (source, message_id, received_at)
FROM {usable_weather}
WHERE source = 'extract'
QUALIFY row_number() OVER (
    PARTITION BY fecha, lote
    ORDER BY list_count([temp_max, temp_min, precipitacion_mm, humedad_pct]) DESC,
             temp_max, temp_min, precipitacion_mm, humedad_pct
) = 1
