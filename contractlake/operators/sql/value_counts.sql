-- How often each extract column holds each text, with the number and the date that it spells.
-- Every column has a row for null, even if its count is zero.
SELECT dataset, column_name, cell, sum(weight)::BIGINT AS n,
       CASE WHEN regexp_full_match(cell, {number_pattern})
            THEN CAST(regexp_extract(cell, '\S+') AS DOUBLE) END AS number,
       CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001'
            THEN TRY_CAST(cell AS DATE) END AS on_day
FROM (
    SELECT *, 1 AS weight FROM {raw_cells}
    UNION ALL
    SELECT dataset, unnest(declared), NULL, 0 FROM {declared_columns}
)
GROUP BY dataset, column_name, cell
