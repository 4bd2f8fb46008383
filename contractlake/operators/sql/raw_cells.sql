-- Every cell of both extracts, with empty text as null.
SELECT 'yield' AS dataset, column_name, nullif(cell, '') AS cell
FROM yield_extract UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'weather', column_name, nullif(cell, '')
FROM weather_extract UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
