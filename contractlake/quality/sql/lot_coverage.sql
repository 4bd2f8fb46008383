WITH lots AS (
    SELECT lote, count(campana) AS harvests, count(fecha) AS weather_days,
           translate(trim(lote, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS spelling
    FROM (SELECT * FROM {clean_yield} UNION ALL BY NAME SELECT * FROM {clean_weather})
    WHERE lote IS NOT NULL
    GROUP BY lote
)
SELECT lote, harvests, weather_days,
       CASE WHEN weather_days = 0 THEN 'yield_only'
            WHEN harvests = 0 THEN 'weather_only'
            ELSE 'both' END AS coverage,
       CASE WHEN weather_days = 0 THEN (
                SELECT first(o.lote ORDER BY o.weather_days DESC, o.lote) FROM lots AS o
                WHERE o.spelling = lots.spelling AND o.weather_days > 0
            )
            WHEN harvests = 0 THEN (
                SELECT first(o.lote ORDER BY o.harvests DESC, o.lote) FROM lots AS o
                WHERE o.spelling = lots.spelling AND o.harvests > 0
            ) END AS likely_lot
FROM lots
