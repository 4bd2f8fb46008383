-- The columns of each extract.
SELECT 'yield' AS dataset,
       ['campana', 'lote', 'cultivo', 'rinde_kg_ha', 'superficie_ha', 'fecha_cosecha'] AS declared
UNION ALL
SELECT 'weather', ['fecha', 'lote', 'temp_max', 'temp_min', 'precipitacion_mm', 'humedad_pct']
