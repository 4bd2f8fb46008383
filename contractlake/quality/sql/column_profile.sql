SELECT dataset, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_values,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       max(n) FILTER (cell IS NOT NULL) AS top_count,
       max(len(cell))::INT AS max_length,
       coalesce(sum(n) FILTER (number IS NOT NULL), 0)::BIGINT AS number_count,
       min(number) AS min_number, max(number) AS max_number,
       fsum(number * n) / number_count AS mean_number
FROM {value_counts}
GROUP BY dataset, column_name
