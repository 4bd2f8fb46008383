SELECT file_id, fecha, lote, temp_max, temp_min, precipitacion_mm, humedad_pct, malformed
FROM {judged_weather}
WHERE source = 'upload'
