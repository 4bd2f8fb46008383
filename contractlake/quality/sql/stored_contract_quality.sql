WITH contracts AS (
    SELECT *, coalesce(NOT list_has_all(declared, unique_keys), false) AS key_column_missing
    FROM contract_versions JOIN {declared_columns} USING (dataset)
), counts AS {value_counts},
null_shares AS (
    SELECT dataset, 100 * coalesce(sum(n) FILTER (cell IS NULL), 0) / sum(n) AS null_pct
    FROM counts
    WHERE n > 0
    GROUP BY dataset, column_name
), key_sizes AS (
    SELECT contract_id, sum(copies) AS n,
           list_transform(unique_keys, lambda name: cells[list_position(declared, name)]) AS key
    FROM contracts JOIN {extract_rows} USING (dataset)
    WHERE len(unique_keys) > 0 AND NOT key_column_missing
    GROUP BY ALL
), outcomes AS (
    SELECT contract_id,
           CASE WHEN max_null_pct IS NOT NULL THEN (
               SELECT count(*) FROM null_shares AS s
               WHERE s.dataset = c.dataset AND null_pct > max_null_pct
           ) END AS null_failures,
           key_column_missing,
           CASE WHEN len(unique_keys) > 0 AND NOT key_column_missing THEN (
               SELECT coalesce(sum(n), 0)::BIGINT FROM key_sizes AS k
               WHERE k.contract_id = c.contract_id AND n > 1
           ) END AS duplicate_rows,
           CASE WHEN min_date IS NOT NULL AND max_date IS NOT NULL THEN (
               SELECT coalesce(sum(n), 0)::BIGINT FROM counts
               WHERE counts.dataset = c.dataset AND on_day NOT BETWEEN min_date AND max_date
                 AND column_name IN (
                     SELECT column_name FROM contract_columns AS d
                     WHERE d.contract_id = c.contract_id AND column_type = 'date'
                 )
           ) END AS dates_out_of_range
    FROM contracts AS c
)
SELECT *, NOT key_column_missing
          AND greatest(null_failures, duplicate_rows, dates_out_of_range, 0) = 0 AS all_passed
FROM outcomes
