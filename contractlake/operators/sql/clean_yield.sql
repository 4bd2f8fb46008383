-- One usable yield extract row per key: fewest nulls, then lowest values, nulls last.
SELECT * EXCLUDE (source, message_id, received_at)
FROM {usable_yield}
WHERE source = 'extract'
QUALIFY row_number() OVER (
    PARTITION BY campana, lote, fecha_cosecha
    ORDER BY (cultivo IS NULL)::INT + (rinde_kg_ha IS NULL)::INT + (superficie_ha IS NULL)::INT,
             cultivo, rinde_kg_ha, superficie_ha
) = 1
