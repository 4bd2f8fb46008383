WITH bounds(column_name, low, high) AS (
    VALUES ('temp_max', -20, 55), ('temp_min', -30, 45), ('precipitacion_mm', 0, 500),
           ('humedad_pct', 0, 100), ('rinde_kg_ha', 0, 25000), ('superficie_ha', 0, 'inf'::DOUBLE)
), units(column_name, unit, factor) AS (
    VALUES ('temp_max', '°C', 1), ('temp_min', '°C', 1), ('humedad_pct', '%', 1),
           ('precipitacion_mm', 'mm', 1), ('precipitacion_mm', 'cm', 10),
           ('precipitacion_mm', 'in', 25.4), ('rinde_kg_ha', 'kg/ha', 1), ('rinde_kg_ha', 'kg', 1),
           ('rinde_kg_ha', 'qq/ha', 100), ('rinde_kg_ha', 't/ha', 1000), ('superficie_ha', 'ha', 1),
           ('superficie_ha', 'ac', 0.404686)
), counts AS (
    SELECT dataset, column_name, cell AS bad_value, n AS row_count, trim(cell, ' ') AS text,
           number, on_day
    FROM {value_counts}
), proposals AS (
    SELECT counts.*, 'decimal_comma' AS fault, replace(text, ',', '.') AS proposed_value
    FROM counts JOIN bounds USING (column_name)
    WHERE regexp_full_match(text, '[+-]?\d+,\d\d?')
      AND TRY_CAST(proposed_value AS DOUBLE) BETWEEN low AND high
    UNION ALL
    SELECT counts.*, 'unit',
           rtrim(rtrim(round(
               TRY_CAST(replace(regexp_extract(text, '^[-+\d.,]+'), ',', '.') AS DECIMAL(24, 6))
               * factor, 6
           )::VARCHAR, '0'), '.') AS converted
    FROM counts JOIN bounds USING (column_name) JOIN units USING (column_name)
    WHERE regexp_extract(text, '^[+-]?\d+(?:\.\d+|,\d\d?)? *(.*)$', 1) = unit
      AND TRY_CAST(converted AS DOUBLE) BETWEEN low AND high
    UNION ALL
    SELECT *, CASE WHEN text LIKE '%/%' THEN 'day_first' ELSE 'year_first' END,
           try_strptime(regexp_extract(text, '^[^ T]+'), ['%Y-%m-%d', '%d/%m/%Y'])::DATE::VARCHAR
    FROM counts
    WHERE column_name LIKE 'fecha%' AND on_day IS NULL
      AND regexp_full_match(text, '\d\d/\d\d/\d{4}|\d{4}-\d\d?-\d\d?([ T]\d\d:\d\d(:\d\d)?)?')
    UNION ALL
    SELECT counts.*, 'spelling', crop
    FROM counts
    JOIN unnest(['soja', 'maíz', 'trigo', 'girasol', 'cebada']) AS crops(crop)
        ON lower(strip_accents(text)) = strip_accents(crop)
        -- DuckDB counts bytes, so the one accented letter is given a single one.
        OR levenshtein(replace(lower(text), 'í', '!'), replace(crop, 'í', '!')) <= 1
    WHERE column_name = 'cultivo' AND bad_value <> crop
)
SELECT * EXCLUDE (text, number, on_day) FROM proposals WHERE proposed_value IS NOT NULL
