SELECT nullif(COLUMNS(*), '') FROM weather_extract
