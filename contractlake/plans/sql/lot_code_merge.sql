SELECT * FROM {gold_rows clean_yield=folded_yield clean_weather=folded_weather}
