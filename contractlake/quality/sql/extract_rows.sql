-- The distinct rows of both extracts as lists of cells, with their number of copies.
SELECT row_number() OVER () AS row_id, *
FROM (
    SELECT 'yield' AS dataset, list_transform(
               [campana, lote, cultivo, rinde_kg_ha, superficie_ha, fecha_cosecha],
               lambda cell: nullif(cell, '')
           ) AS cells, count(*) AS copies
    FROM yield_extract
    GROUP BY ALL
    UNION ALL
    SELECT 'weather', list_transform(
               [fecha, lote, temp_max, temp_min, precipitacion_mm, humedad_pct],
               lambda cell: nullif(cell, '')
           ), count(*)
    FROM weather_extract
    GROUP BY ALL
)
