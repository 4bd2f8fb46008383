WITH rules AS (
    SELECT unnest([
        'missing_columns:*', 'extra_columns:*',
        'unexpected_nulls:fecha', 'invalid_date:fecha',
        'unexpected_nulls:lote',
        'invalid_type:temp_max', 'below_min:temp_max', 'above_max:temp_max',
        'invalid_type:temp_min', 'below_min:temp_min', 'above_max:temp_min',
        'invalid_type:precipitacion_mm', 'below_min:precipitacion_mm', 'above_max:precipitacion_mm',
        'invalid_type:humedad_pct', 'below_min:humedad_pct', 'above_max:humedad_pct'
    ]) AS fault
), found AS (
    SELECT unnest(faults) AS fault FROM {judged_weather} WHERE source = 'extract'
)
SELECT split_part(rules.fault, ':', 1) AS rule_name,
       split_part(rules.fault, ':', 2) AS column_name,
       CASE WHEN rule_name = 'extra_columns' THEN 'warning' ELSE 'error' END AS severity,
       count(found.fault) AS violations,
       violations = 0 AS passed,
       max(violations) OVER () = 0 AS dataset_valid
FROM rules
LEFT JOIN found ON found.fault = rules.fault
GROUP BY rules.fault
