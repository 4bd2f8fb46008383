WITH redelivered AS (
    SELECT * EXCLUDE (source, message_id, received_at)
    FROM {usable_yield}
    WHERE source = 'feed' AND campana = '2024'
    QUALIFY row_number() OVER (
        PARTITION BY campana, lote, fecha_cosecha
        ORDER BY (cultivo IS NULL)::INT + (rinde_kg_ha IS NULL)::INT + (superficie_ha IS NULL)::INT,
                 cultivo, rinde_kg_ha, superficie_ha
    ) = 1
)
SELECT * FROM redelivered
UNION ALL
SELECT * FROM {silver_clean_yield} AS kept
WHERE NOT EXISTS (SELECT 1 FROM redelivered AS r WHERE r.lote IS NOT DISTINCT FROM kept.lote)
