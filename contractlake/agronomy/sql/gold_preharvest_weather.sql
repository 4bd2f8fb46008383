-- Clean harvests with a summary of their lot's weather in the 120 days before.
-- Quotients are cut off at the sixth decimal by integer division, and then rounded as decimals.
WITH harvests AS {clean_yield},
millionths AS (
    SELECT lote, fecha_cosecha,
           sum(round(temp_max * 1e6)::BIGINT) // count(temp_max) AS high,
           sum(round(temp_min * 1e6)::BIGINT) // count(temp_min) AS low,
           sum(round(precipitacion_mm * 1e6)::BIGINT) AS rain,
           sum(round(humedad_pct * 1e6)::BIGINT) // count(humedad_pct) AS humidity,
           count(*) AS readings
    FROM (SELECT DISTINCT lote, fecha_cosecha FROM harvests)
    JOIN {clean_weather} USING (lote)
    WHERE fecha_cosecha - fecha BETWEEN 1 AND 120
    GROUP BY ALL
)
SELECT campana, lote, cultivo, rinde_kg_ha, superficie_ha, fecha_cosecha,
       round(high::BIGINT * 0.000001, 1)::DOUBLE AS avg_temp_max,
       round(low::BIGINT * 0.000001, 1)::DOUBLE AS avg_temp_min,
       round(rain::BIGINT * 0.000001, 1)::DOUBLE AS total_precip_mm,
       round(humidity::BIGINT * 0.000001, 1)::DOUBLE AS avg_humedad_pct,
       readings AS dias_con_datos_clima,
       round(
           (round(rinde_kg_ha * 1e7)::BIGINT // nullif(round(total_precip_mm * 10)::BIGINT, 0))
           * 0.000001, 2
       )::DOUBLE AS rinde_por_mm_precip
FROM harvests
LEFT JOIN millionths USING (lote, fecha_cosecha)
