SELECT * EXCLUDE (received_at) FROM {merged_weather}
