SELECT * EXCLUDE (received_at)
FROM (SELECT * FROM {gold_rows} UNION ALL BY NAME SELECT * FROM {enriched_messages})
QUALIFY row_number() OVER (
    PARTITION BY campana, lote, fecha_cosecha ORDER BY received_at DESC NULLS LAST, message_id DESC
) = 1
