SELECT campana, h.lote, fecha_cosecha, fecha AS weather_date,
       (fecha_cosecha - fecha)::INT AS age_days, temp_max, temp_min, precipitacion_mm, humedad_pct
FROM {clean_yield} AS h
ASOF LEFT JOIN {weather_series} AS w ON w.lote = h.lote AND fecha_cosecha >= fecha
