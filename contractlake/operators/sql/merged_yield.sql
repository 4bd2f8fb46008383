-- Clean yield, with each key replaced or added by its latest usable message.
SELECT *
FROM (
    SELECT * FROM {clean_yield}
    UNION ALL BY NAME
    SELECT * EXCLUDE (source) FROM {usable_yield} WHERE source = 'feed'
)
QUALIFY row_number() OVER (
    PARTITION BY campana, lote, fecha_cosecha ORDER BY received_at DESC NULLS LAST, message_id DESC
) = 1
