WITH raw AS (
    SELECT * FROM {judged_weather} WHERE source = 'extract'
), checks AS (
    SELECT 'null_percentage' AS check_name, column_name,
           (sum(n) FILTER (cell IS NULL))::BIGINT AS violations,
           round_even(10000 * violations / nullif(sum(n), 0), 0) / 100 AS null_pct,
           NULL AS sample_values, violations * 100 <= 10 * sum(n) AS passed
    FROM {value_counts}
    WHERE dataset = 'weather'
    GROUP BY column_name
    UNION ALL
    SELECT 'unique_keys', '*', count(*), NULL, NULL, count(*) = 0
    FROM (SELECT 1 FROM raw QUALIFY count(*) OVER (PARTITION BY fecha, lote) > 1)
    UNION ALL
    SELECT 'date_range', 'fecha', count(*), NULL,
           array_to_string(list_sort(list(DISTINCT fecha))[1:5], ','), count(*) = 0
    FROM raw
    WHERE out_of_range
)
SELECT *, bool_and(passed) OVER () AS all_passed FROM checks
