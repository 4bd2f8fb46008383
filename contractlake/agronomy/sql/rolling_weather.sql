SELECT fecha, lote,
       sum(precipitacion_mm) OVER last_7 AS precip_7d_mm,
       sum(precipitacion_mm) OVER last_30 AS precip_30d_mm,
       sum(precipitacion_mm) OVER (PARTITION BY lote, year(fecha) ORDER BY fecha) AS precip_year_mm,
       avg(temp_max) OVER last_7 AS avg_temp_max_7d,
       count(*) OVER last_30 AS days_30d
FROM {weather_series}
WINDOW last_7 AS (PARTITION BY lote ORDER BY fecha RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY lote ORDER BY fecha RANGE INTERVAL 29 DAYS PRECEDING)
