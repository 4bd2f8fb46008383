WITH raw AS (
    SELECT *, count(*) OVER (PARTITION BY lote, fecha) AS copies
    FROM {judged_weather}
    WHERE source = 'extract'
), lots AS (
    SELECT lote, count(*) AS row_count,
           count(*) FILTER (len(faults) > 0) AS invalid_rows,
           count(*) FILTER (copies > 1) AS duplicate_rows,
           count(*) FILTER (out_of_range) AS dates_out_of_range,
           [count(fecha), count(lote), count(temp_max), count(temp_min),
            count(precipitacion_mm), count(humedad_pct)] AS filled
    FROM raw
    GROUP BY lote
)
SELECT * EXCLUDE (filled),
       ['fecha', 'lote', 'temp_max', 'temp_min', 'precipitacion_mm', 'humedad_pct'][
           list_position(filled, list_min(filled))
       ] AS worst_null_column,
       100 * (row_count - list_min(filled)) / row_count AS worst_null_pct,
       invalid_rows + duplicate_rows + dates_out_of_range = 0 AND worst_null_pct <= 10 AS passed
FROM lots
