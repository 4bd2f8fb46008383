SELECT * FROM {clean_weather usable_weather=recoded_weather}
