SELECT fecha, lote, temp_max, temp_min, precipitacion_mm, humedad_pct, failed_column,
       CASE WHEN fecha IS NULL THEN 'missing_date'
            WHEN on_day IS NULL THEN 'invalid_date'
            ELSE 'out_of_bounds' END AS reason
FROM {judged_weather}
WHERE source = 'extract' AND failed_column IS NOT NULL
