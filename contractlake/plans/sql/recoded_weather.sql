-- Clean weather under the right lot codes, shaped like usable rows so that it can be deduplicated again.
SELECT 'extract' AS source, NULL AS message_id, NULL AS received_at,
       stored.* REPLACE (right_lote AS lote)
FROM {clean_weather} AS stored LEFT JOIN {right_lot_codes} ON stored.lote = spelling
