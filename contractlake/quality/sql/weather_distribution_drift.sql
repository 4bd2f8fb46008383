WITH counts AS MATERIALIZED (
    SELECT measure, year(fecha)::INT AS obs_year, reading, count(*) AS n
    FROM {clean_weather}
    UNPIVOT (reading FOR measure IN (temp_max, temp_min, precipitacion_mm, humedad_pct))
    WHERE year(fecha) BETWEEN 2020 AND 2026
    GROUP BY ALL
), both_years AS (
    SELECT measure, obs_year, reading, n AS this_year, 0 AS year_before FROM counts
    UNION ALL
    SELECT measure, obs_year + 1, reading, 0, n FROM counts
), thresholds AS (
    SELECT measure, obs_year,
           (sum(this_year) OVER pair)::BIGINT AS value_count,
           (sum(year_before) OVER pair)::BIGINT AS previous_count,
           sum(this_year) OVER (pair ORDER BY reading) AS at_or_below,
           sum(year_before) OVER (pair ORDER BY reading) AS previously_at_or_below
    FROM both_years
    WINDOW pair AS (PARTITION BY measure, obs_year)
)
SELECT measure, obs_year, value_count, previous_count,
       max(abs(at_or_below / value_count - previously_at_or_below / previous_count)) AS drift
FROM thresholds
WHERE value_count > 0 AND previous_count > 0
GROUP BY ALL
