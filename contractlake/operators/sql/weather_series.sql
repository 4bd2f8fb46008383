-- Clean weather of known lots on the days that the contract allows.
SELECT * FROM {clean_weather} WHERE lote IS NOT NULL AND year(fecha) BETWEEN 2020 AND 2026
