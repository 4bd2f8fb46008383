-- Clean weather, with each key replaced or added by its latest usable message.
SELECT *
FROM (
    SELECT * FROM {clean_weather}
    UNION ALL BY NAME
    SELECT * EXCLUDE (source) FROM {usable_weather} WHERE source = 'feed'
)
QUALIFY row_number() OVER (
    PARTITION BY fecha, lote ORDER BY received_at DESC NULLS LAST, message_id DESC
) = 1
