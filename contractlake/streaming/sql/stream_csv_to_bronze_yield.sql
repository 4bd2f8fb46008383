SELECT file_id, campana, lote, cultivo, rinde_kg_ha, superficie_ha, fecha_cosecha
FROM {judged_yield}
WHERE source = 'upload' AND NOT malformed
