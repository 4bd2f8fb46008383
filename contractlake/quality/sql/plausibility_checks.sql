WITH harvests AS (
    SELECT *, [split_part(fault, ':', 2) FOR fault IN faults] AS faulty
    FROM {judged_yield} WHERE source = 'extract'
), readings AS (
    SELECT *, [split_part(fault, ':', 2) FOR fault IN faults] AS faulty
    FROM {judged_weather} WHERE source = 'extract'
), verdicts AS (
    SELECT 'yield' AS dataset, 'harvested_in_season' AS condition,
           campana = year(on_day)::VARCHAR OR campana = (year(on_day) - 1)::VARCHAR AS holds
    FROM harvests WHERE NOT list_has_any(faulty, ['campana', 'fecha_cosecha'])
    UNION ALL
    SELECT 'yield', 'yield_has_an_area', kg_ha = 0 OR area > 0
    FROM harvests WHERE NOT list_has_any(faulty, ['rinde_kg_ha', 'superficie_ha'])
    UNION ALL
    SELECT 'weather', 'temperatures_in_order', low <= high
    FROM readings WHERE NOT list_has_any(faulty, ['temp_min', 'temp_max'])
    UNION ALL
    SELECT 'weather', 'rain_comes_with_humidity', rain < 10 OR humidity >= 20
    FROM readings WHERE NOT list_has_any(faulty, ['precipitacion_mm', 'humedad_pct'])
    UNION ALL
    -- Undecided rows keep the conditions of an empty extract in the result.
    VALUES ('yield', 'harvested_in_season', NULL), ('yield', 'yield_has_an_area', NULL),
           ('weather', 'temperatures_in_order', NULL), ('weather', 'rain_comes_with_humidity', NULL)
)
SELECT dataset, condition, count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS violations
FROM verdicts
GROUP BY ALL
