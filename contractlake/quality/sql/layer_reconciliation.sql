WITH raw AS (
    SELECT 'yield' AS dataset, lote, campana, on_day, failed_column
    FROM {judged_yield} WHERE source = 'extract'
    UNION ALL
    SELECT 'weather', lote, NULL, on_day, failed_column
    FROM {judged_weather} WHERE source = 'extract'
), counted AS (
    SELECT dataset, lote, count(*) AS raw_rows,
           count(*) FILTER (failed_column = 'campana') AS no_season_rows,
           count(*) FILTER (failed_column LIKE 'fecha%') AS bad_date_rows,
           count(failed_column) AS dropped,
           count(DISTINCT (campana, on_day)) FILTER (failed_column IS NULL) AS silver_rows
    FROM raw
    GROUP BY ALL
)
SELECT dataset, lote, raw_rows, no_season_rows, bad_date_rows,
       dropped - no_season_rows - bad_date_rows AS out_of_bounds_rows,
       raw_rows - dropped - silver_rows AS duplicate_rows, silver_rows
FROM counted
