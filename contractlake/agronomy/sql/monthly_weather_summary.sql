WITH days AS (
    SELECT *, avg(precipitacion_mm) OVER (PARTITION BY lote, month(fecha)) AS normal
    FROM {weather_series}
)
SELECT lote, date_trunc('month', fecha)::DATE AS month_start, count(*) AS weather_days,
       avg(temp_max) AS avg_temp_max, avg(temp_min) AS avg_temp_min,
       avg(humedad_pct) AS avg_humedad_pct, sum(precipitacion_mm) AS total_precip_mm,
       avg(precipitacion_mm) AS daily_precip_mm, max(normal) AS normal_daily_precip_mm
FROM days
GROUP BY ALL
