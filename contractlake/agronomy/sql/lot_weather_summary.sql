-- Quotients are cut off at the sixth decimal by integer division, and then rounded as decimals.
WITH millionths AS (
    SELECT lote,
           sum(round(temp_max * 1e6)::BIGINT) // count(temp_max) AS avg_temp_max,
           sum(round(temp_min * 1e6)::BIGINT) // count(temp_min) AS avg_temp_min,
           sum(round(precipitacion_mm * 1e6)::BIGINT) AS total_precip_mm,
           sum(round(humedad_pct * 1e6)::BIGINT) // count(humedad_pct) AS avg_humedad_pct,
           count(*) AS dias_con_datos_clima
    FROM {clean_weather}
    GROUP BY lote
)
SELECT lote, round(COLUMNS('^(avg|total)_')::BIGINT * 0.000001, 1)::DOUBLE, dias_con_datos_clima
FROM millionths FULL JOIN (SELECT DISTINCT lote FROM {clean_yield}) USING (lote)
WHERE lote IS NOT NULL
