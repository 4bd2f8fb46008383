WITH weather AS {weather_series},
calendar AS (
    SELECT lote, unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
    FROM weather
    GROUP BY lote
), known AS (
    SELECT lote, measure, fecha, reading,
           lead(fecha) OVER by_day - fecha AS span, lead(reading) OVER by_day - reading AS rise
    FROM weather UNPIVOT (reading FOR measure IN (temp_max, temp_min))
    WINDOW by_day AS (PARTITION BY lote, measure ORDER BY fecha)
), estimates AS (
    SELECT lote, fecha + step::INT AS fecha, count(*) AS filled,
           max(round(reading + rise * step / span, 6)) FILTER (measure = 'temp_max') AS high,
           max(round(reading + rise * step / span, 6)) FILTER (measure = 'temp_min') AS low
    FROM (SELECT *, unnest(range(1, span)) AS step FROM known WHERE span <= 8)
    GROUP BY ALL
)
SELECT fecha, lote, weather.fecha IS NOT NULL AS observed,
       coalesce(temp_max, high) AS temp_max, coalesce(temp_min, low) AS temp_min,
       coalesce(filled, 0)::INT AS filled_values
FROM calendar
LEFT JOIN weather USING (lote, fecha)
LEFT JOIN estimates USING (lote, fecha)
