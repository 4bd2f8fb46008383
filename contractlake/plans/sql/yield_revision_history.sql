WITH changes AS (
    SELECT *
    FROM (SELECT * FROM {clean_yield} UNION ALL BY NAME SELECT * FROM {yield_messages})
    QUALIFY row(cultivo, rinde_kg_ha, superficie_ha) IS DISTINCT FROM
        lag(row(cultivo, rinde_kg_ha, superficie_ha)) OVER (
            PARTITION BY campana, lote, fecha_cosecha ORDER BY received_at NULLS FIRST, message_id
        )
)
SELECT campana, lote, cultivo, rinde_kg_ha, superficie_ha, fecha_cosecha,
       (row_number() OVER arrival)::INT AS revision,
       received_at AS valid_from,
       lead(received_at) OVER arrival AS valid_to
FROM changes
WINDOW arrival AS (
    PARTITION BY campana, lote, fecha_cosecha ORDER BY received_at NULLS FIRST, message_id
)
