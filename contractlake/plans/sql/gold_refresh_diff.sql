SELECT n.campana, n.lote, n.fecha_cosecha,
       CASE WHEN o.campana IS NULL THEN 'added' ELSE 'changed' END AS change_type,
       CASE WHEN o.campana IS NOT NULL THEN concat_ws(
           ',',
           CASE WHEN o.avg_humedad_pct IS DISTINCT FROM n.avg_humedad_pct
                THEN 'avg_humedad_pct' END,
           CASE WHEN o.avg_temp_max IS DISTINCT FROM n.avg_temp_max
                THEN 'avg_temp_max' END,
           CASE WHEN o.avg_temp_min IS DISTINCT FROM n.avg_temp_min
                THEN 'avg_temp_min' END,
           CASE WHEN o.cultivo IS DISTINCT FROM n.cultivo
                THEN 'cultivo' END,
           CASE WHEN o.dias_con_datos_clima IS DISTINCT FROM n.dias_con_datos_clima
                THEN 'dias_con_datos_clima' END,
           CASE WHEN o.rinde_kg_ha IS DISTINCT FROM n.rinde_kg_ha
                THEN 'rinde_kg_ha' END,
           CASE WHEN o.rinde_por_mm_precip IS DISTINCT FROM n.rinde_por_mm_precip
                THEN 'rinde_por_mm_precip' END,
           CASE WHEN o.superficie_ha IS DISTINCT FROM n.superficie_ha
                THEN 'superficie_ha' END,
           CASE WHEN o.total_precip_mm IS DISTINCT FROM n.total_precip_mm
                THEN 'total_precip_mm' END
       ) END AS changed_columns,
       o.rinde_kg_ha AS old_yield, n.rinde_kg_ha AS new_yield,
       o.rinde_por_mm_precip AS old_ratio, n.rinde_por_mm_precip AS new_ratio
FROM {merged_gold} AS n
LEFT JOIN {gold_rows} AS o
    ON o.campana = n.campana AND o.fecha_cosecha = n.fecha_cosecha
    AND o.lote IS NOT DISTINCT FROM n.lote
WHERE n.campana = '2024' AND changed_columns IS DISTINCT FROM ''
