-- Each usable yield message with a summary of all its lot's clean weather.
SELECT * FROM {gold_rows clean_yield=yield_messages}
