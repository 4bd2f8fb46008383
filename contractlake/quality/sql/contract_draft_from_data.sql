WITH shares AS (
    SELECT *,
           sum(n) FILTER (cell IS NOT NULL) OVER of_column AS filled,
           sum(n) FILTER (number IS NOT NULL) OVER of_column AS numbers,
           sum(n) OVER (of_column ORDER BY number) AS at_or_below
    FROM {value_counts}
    WINDOW of_column AS (PARTITION BY dataset, column_name)
)
SELECT dataset, column_name,
       CASE WHEN sum(n) FILTER (on_day IS NOT NULL) * 10 >= max(filled) * 9 THEN 'date'
            WHEN max(numbers) * 10 >= max(filled) * 9 THEN 'numeric'
            ELSE 'string' END AS column_type,
       coalesce(sum(n) FILTER (cell IS NULL) * 100 > sum(n), false) AS is_nullable,
       CASE WHEN column_type = 'numeric'
            THEN min(number) FILTER (at_or_below * 100 >= numbers) END AS min_value,
       CASE WHEN column_type = 'numeric'
            THEN min(number) FILTER (at_or_below * 100 >= numbers * 99) END AS max_value,
       CASE WHEN column_type = 'string'
                 AND sum(n) FILTER (cell IS NOT NULL AND n * 20 >= filled) * 10 >= max(filled) * 9
            THEN string_agg(cell, ',' ORDER BY cell) FILTER (n * 20 >= filled) END AS allowed_values
FROM shares
GROUP BY dataset, column_name
