WITH weather AS (
    SELECT * FROM {judged_weather} WHERE source = 'extract'
), latest AS (
    SELECT 'yield' AS dataset, NULL AS lote, 24 AS allowed,
           max(on_day) FILTER (on_day <= '2025-03-01') AS latest_date
    FROM {judged_yield}
    WHERE source = 'extract'
    UNION ALL
    SELECT 'weather', NULL, 12, max(on_day) FILTER (on_day <= '2025-03-01') FROM weather
    UNION ALL
    SELECT 'weather', lote, 12, max(on_day) FILTER (on_day <= '2025-03-01')
    FROM weather
    WHERE lote IS NOT NULL
    GROUP BY lote
)
SELECT dataset, lote, latest_date,
       CASE WHEN latest_date IS NOT NULL
            THEN greatest((DATE '2025-03-01' - latest_date - 2) * 24 + 6, 0) END AS delay_hours,
       coalesce(delay_hours <= allowed, false) AS passed
FROM latest
