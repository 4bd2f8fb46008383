-- Each distinct extract value with each stored rule that it breaks.
WITH judged AS (
    SELECT contract_id, column_id, column_name, cell, n,
           coalesce(nullif(date_pattern, ''), '%Y-%m-%d') AS pattern,
           -- strptime takes only constant formats: these are the ones that contracts use.
           CASE pattern
               WHEN '%Y-%m-%d' THEN on_day IS NOT NULL
               WHEN '%d/%m/%Y' THEN strftime(try_strptime(cell, '%d/%m/%Y'), '%d/%m/%Y') = cell
           END AS is_date,
           unnest([
               CASE WHEN cell IS NULL AND NOT is_nullable THEN 'unexpected_nulls' END,
               CASE WHEN column_type = 'numeric' AND cell IS NOT NULL AND number IS NULL
                    THEN 'invalid_type' END,
               CASE WHEN column_type = 'numeric' AND number < min_value THEN 'below_min' END,
               CASE WHEN column_type = 'numeric' AND number > max_value THEN 'above_max' END,
               CASE WHEN column_type = 'date' AND cell IS NOT NULL AND is_date IS NOT TRUE
                    THEN 'invalid_date' END,
               CASE WHEN NOT list_contains(allowed_values, cell) THEN 'invalid_values' END
           ]) AS rule_name
    FROM contract_versions
    JOIN contract_columns USING (contract_id)
    JOIN (FROM {value_counts} WHERE n > 0) USING (dataset, column_name)
)
SELECT contract_id, column_id, column_name, rule_name, cell, n FROM judged WHERE rule_name NOT NULL
