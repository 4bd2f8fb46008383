SELECT lote, fecha + 1 AS gap_start,
       lead(fecha) OVER (PARTITION BY lote ORDER BY fecha) - 1 AS gap_end,
       (gap_end - fecha)::INT AS missing_days
FROM {weather_series}
QUALIFY missing_days > 0
