-- The typed yield rows that cleaning does not drop.
SELECT source, message_id, received_at,
       campana, lote, cultivo, kg_ha AS rinde_kg_ha, area AS superficie_ha, on_day AS fecha_cosecha
FROM {judged_yield}
WHERE failed_column IS NULL
