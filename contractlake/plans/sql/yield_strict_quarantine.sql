SELECT campana, lote, cultivo, rinde_kg_ha, superficie_ha, fecha_cosecha,
       array_to_string(list_sort(
           CASE WHEN out_of_range THEN faults || ['date_range:fecha_cosecha'] ELSE faults END
       ), ',') AS reasons
FROM {judged_yield}
WHERE source = 'extract' AND (out_of_range OR len(faults) > 0)
