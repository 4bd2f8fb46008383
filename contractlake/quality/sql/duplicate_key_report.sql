SELECT fecha, lote, count(*) AS row_count,
       count(DISTINCT (high, low, rain, humidity)) AS variants,
       nullif(concat_ws(
           ',',
           CASE WHEN count(DISTINCT high) > 1 THEN 'temp_max' END,
           CASE WHEN count(DISTINCT low) > 1 THEN 'temp_min' END,
           CASE WHEN count(DISTINCT rain) > 1 THEN 'precipitacion_mm' END,
           CASE WHEN count(DISTINCT humidity) > 1 THEN 'humedad_pct' END
       ), '') AS conflicting_columns
FROM {judged_weather}
WHERE source = 'extract'
GROUP BY fecha, lote
HAVING count(*) > 1
