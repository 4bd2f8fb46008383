WITH readings AS (
    SELECT lote, measure, fecha, stuck_value,
           fecha - (row_number() OVER (PARTITION BY lote, measure, stuck_value ORDER BY fecha))::INT
               AS run
    FROM {weather_series} UNPIVOT (stuck_value FOR measure IN (temp_max, temp_min, humedad_pct))
)
SELECT lote, measure, min(fecha) AS run_start, max(fecha) AS run_end, count(*)::INT AS run_days,
       stuck_value
FROM readings
GROUP BY lote, measure, stuck_value, run
HAVING count(*) >= 5
