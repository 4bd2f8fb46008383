WITH rules AS (
    SELECT unnest([
        'missing_columns:*', 'extra_columns:*',
        'unexpected_nulls:campana',
        'unexpected_nulls:lote',
        'unexpected_nulls:cultivo', 'invalid_values:cultivo',
        'invalid_type:rinde_kg_ha', 'below_min:rinde_kg_ha', 'above_max:rinde_kg_ha',
        'unexpected_nulls:superficie_ha', 'invalid_type:superficie_ha', 'below_min:superficie_ha',
        'unexpected_nulls:fecha_cosecha', 'invalid_date:fecha_cosecha'
    ]) AS fault
), found AS (
    SELECT unnest(faults) AS fault FROM {judged_yield} WHERE source = 'extract'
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
