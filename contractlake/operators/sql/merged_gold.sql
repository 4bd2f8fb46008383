-- Gold rows after both feeds were merged in.
SELECT * EXCLUDE (message_id, received_at)
FROM {gold_rows clean_yield=merged_yield clean_weather=merged_weather}
