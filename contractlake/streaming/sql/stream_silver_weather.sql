SELECT * FROM {merged_weather} WHERE message_id IS NOT NULL
