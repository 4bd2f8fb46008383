SELECT * FROM {gold_yield_weather}
