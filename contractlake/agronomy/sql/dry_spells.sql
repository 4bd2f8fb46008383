WITH harvests AS {clean_yield},
observed AS (
    SELECT lote, fecha_cosecha, fecha, precipitacion_mm < 1 AS dry,
           fecha - (row_number() OVER (PARTITION BY lote, fecha_cosecha, dry ORDER BY fecha))::INT
               AS run
    FROM (SELECT DISTINCT lote, fecha_cosecha FROM harvests)
    JOIN {clean_weather} USING (lote)
    WHERE fecha_cosecha - fecha BETWEEN 1 AND 120 AND precipitacion_mm IS NOT NULL
), runs AS (
    SELECT lote, fecha_cosecha, dry, min(fecha) AS first_day, count(*) AS length
    FROM observed
    GROUP BY lote, fecha_cosecha, dry, run
), periods AS (
    SELECT lote, fecha_cosecha, sum(length) AS observed_days,
           max(length * dry::INT)::INT AS longest_dry_days,
           first(first_day ORDER BY length DESC, first_day) FILTER (dry) AS spell_start
    FROM runs
    GROUP BY ALL
)
SELECT campana, lote, fecha_cosecha, coalesce(observed_days, 0)::INT AS observed_days,
       longest_dry_days, spell_start
FROM harvests
LEFT JOIN periods USING (lote, fecha_cosecha)
