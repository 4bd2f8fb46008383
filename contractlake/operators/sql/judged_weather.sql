-- Every raw weather row of every source, with its parsed values, the rules that it breaks and the
-- column for which cleaning drops it.
WITH delivered AS (
    SELECT 'extract' AS source, * FROM weather_extract
    UNION ALL BY NAME
    SELECT 'feed' AS source, * FROM weather_feed
    UNION ALL BY NAME
    SELECT 'upload' AS source, file_id, len(fields) <> len(header) AS malformed,
           fields[list_position(header, 'fecha')] AS fecha,
           fields[list_position(header, 'lote')] AS lote,
           fields[list_position(header, 'temp_max')] AS temp_max,
           fields[list_position(header, 'temp_min')] AS temp_min,
           fields[list_position(header, 'precipitacion_mm')] AS precipitacion_mm,
           fields[list_position(header, 'humedad_pct')] AS humedad_pct
    FROM {upload_lines}
    WHERE dataset = 'weather' AND line_no > 1
), raw AS (
    SELECT * REPLACE (
        nullif(fecha, '') AS fecha,
        nullif(lote, '') AS lote,
        nullif(temp_max, '') AS temp_max,
        nullif(temp_min, '') AS temp_min,
        nullif(precipitacion_mm, '') AS precipitacion_mm,
        nullif(humedad_pct, '') AS humedad_pct
    )
    FROM delivered
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d') AND fecha >= '0001'
                THEN TRY_CAST(fecha AS DATE) END AS on_day,
           CASE WHEN regexp_full_match(temp_max, {number_pattern})
                THEN CAST(regexp_extract(temp_max, '\S+') AS DOUBLE) END AS high,
           CASE WHEN regexp_full_match(temp_min, {number_pattern})
                THEN CAST(regexp_extract(temp_min, '\S+') AS DOUBLE) END AS low,
           CASE WHEN regexp_full_match(precipitacion_mm, {number_pattern})
                THEN CAST(regexp_extract(precipitacion_mm, '\S+') AS DOUBLE) END AS rain,
           CASE WHEN regexp_full_match(humedad_pct, {number_pattern})
                THEN CAST(regexp_extract(humedad_pct, '\S+') AS DOUBLE) END AS humidity
    FROM raw
)
SELECT *,
       list_filter([
           CASE WHEN fecha IS NULL THEN 'unexpected_nulls:fecha'
                WHEN on_day IS NULL THEN 'invalid_date:fecha' END,
           CASE WHEN lote IS NULL THEN 'unexpected_nulls:lote' END,
           CASE WHEN temp_max IS NOT NULL AND high IS NULL THEN 'invalid_type:temp_max'
                WHEN high < -20 THEN 'below_min:temp_max'
                WHEN high > 55 THEN 'above_max:temp_max' END,
           CASE WHEN temp_min IS NOT NULL AND low IS NULL THEN 'invalid_type:temp_min'
                WHEN low < -30 THEN 'below_min:temp_min'
                WHEN low > 45 THEN 'above_max:temp_min' END,
           CASE WHEN precipitacion_mm IS NOT NULL AND rain IS NULL THEN 'invalid_type:precipitacion_mm'
                WHEN rain < 0 THEN 'below_min:precipitacion_mm'
                WHEN rain > 500 THEN 'above_max:precipitacion_mm' END,
           CASE WHEN humedad_pct IS NOT NULL AND humidity IS NULL THEN 'invalid_type:humedad_pct'
                WHEN humidity < 0 THEN 'below_min:humedad_pct'
                WHEN humidity > 100 THEN 'above_max:humedad_pct' END
       ], lambda fault: fault IS NOT NULL) AS faults,
       coalesce(year(on_day) NOT BETWEEN 2020 AND 2026, false) AS out_of_range,
       CASE WHEN on_day IS NULL THEN 'fecha'
            WHEN high NOT BETWEEN -20 AND 55 OR regexp_full_match(temp_max, '(?i)\s*nan\s*')
            THEN 'temp_max'
            WHEN low NOT BETWEEN -30 AND 45 OR regexp_full_match(temp_min, '(?i)\s*nan\s*')
            THEN 'temp_min'
            WHEN rain NOT BETWEEN 0 AND 500 OR regexp_full_match(precipitacion_mm, '(?i)\s*nan\s*')
            THEN 'precipitacion_mm'
            WHEN humidity NOT BETWEEN 0 AND 100 OR regexp_full_match(humedad_pct, '(?i)\s*nan\s*')
            THEN 'humedad_pct' END AS failed_column
FROM parsed
