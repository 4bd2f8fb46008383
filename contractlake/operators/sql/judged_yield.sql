-- Every raw yield row of every source, with its parsed values, the rules that it breaks and the
-- reason for which cleaning drops it.
WITH delivered AS (
    SELECT 'extract' AS source, * FROM yield_extract
    UNION ALL BY NAME
    SELECT 'feed' AS source, * FROM yield_feed
    UNION ALL BY NAME
    SELECT 'upload' AS source, file_id, len(fields) <> len(header) AS malformed,
           fields[list_position(header, 'campana')] AS campana,
           fields[list_position(header, 'lote')] AS lote,
           fields[list_position(header, 'cultivo')] AS cultivo,
           fields[list_position(header, 'rinde_kg_ha')] AS rinde_kg_ha,
           fields[list_position(header, 'superficie_ha')] AS superficie_ha,
           fields[list_position(header, 'fecha_cosecha')] AS fecha_cosecha
    FROM {upload_lines}
    WHERE dataset = 'yield' AND line_no > 1
), raw AS (
    SELECT * REPLACE (
        nullif(campana, '') AS campana,
        nullif(lote, '') AS lote,
        nullif(cultivo, '') AS cultivo,
        nullif(rinde_kg_ha, '') AS rinde_kg_ha,
        nullif(superficie_ha, '') AS superficie_ha,
        nullif(fecha_cosecha, '') AS fecha_cosecha
    )
    FROM delivered
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(fecha_cosecha, '\d{4}-\d\d-\d\d') AND fecha_cosecha >= '0001'
                THEN TRY_CAST(fecha_cosecha AS DATE) END AS on_day,
           CASE WHEN regexp_full_match(rinde_kg_ha, {number_pattern})
                THEN CAST(regexp_extract(rinde_kg_ha, '\S+') AS DOUBLE) END AS kg_ha,
           CASE WHEN regexp_full_match(superficie_ha, {number_pattern})
                THEN CAST(regexp_extract(superficie_ha, '\S+') AS DOUBLE) END AS area
    FROM raw
)
SELECT *,
       list_filter([
           CASE WHEN campana IS NULL THEN 'unexpected_nulls:campana' END,
           CASE WHEN lote IS NULL THEN 'unexpected_nulls:lote' END,
           CASE WHEN cultivo IS NULL THEN 'unexpected_nulls:cultivo'
                WHEN cultivo NOT IN ('soja', 'maíz', 'trigo', 'girasol', 'cebada')
                THEN 'invalid_values:cultivo' END,
           CASE WHEN rinde_kg_ha IS NOT NULL AND kg_ha IS NULL THEN 'invalid_type:rinde_kg_ha'
                WHEN kg_ha < 0 THEN 'below_min:rinde_kg_ha'
                WHEN kg_ha > 25000 THEN 'above_max:rinde_kg_ha' END,
           CASE WHEN superficie_ha IS NULL THEN 'unexpected_nulls:superficie_ha'
                WHEN area IS NULL THEN 'invalid_type:superficie_ha'
                WHEN area < 0 THEN 'below_min:superficie_ha' END,
           CASE WHEN fecha_cosecha IS NULL THEN 'unexpected_nulls:fecha_cosecha'
                WHEN on_day IS NULL THEN 'invalid_date:fecha_cosecha' END
       ], lambda fault: fault IS NOT NULL) AS faults,
       coalesce(year(on_day) NOT BETWEEN 2020 AND 2026, false) AS out_of_range,
       CASE WHEN campana IS NULL THEN 'campana'
            WHEN on_day IS NULL THEN 'fecha_cosecha'
            WHEN kg_ha NOT BETWEEN 0 AND 25000 OR regexp_full_match(rinde_kg_ha, '(?i)\s*nan\s*')
            THEN 'rinde_kg_ha' END AS failed_column
FROM parsed
