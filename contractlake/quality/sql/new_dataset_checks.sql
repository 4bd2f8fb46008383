WITH lines AS (
    SELECT * REPLACE (
        nullif(l_discount::VARCHAR, 'nan')::DOUBLE AS l_discount,
        nullif(l_returnflag, '') AS l_returnflag
    ), count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS copies
    FROM lineitem
), counts AS (
    -- The table has five of the six declared columns; it lacks l_shipmode.
    SELECT 1::BIGINT AS "missing_columns:*",
           (SELECT count(*) - 5 FROM (DESCRIBE lineitem)) AS "extra_columns:*",
           count(*) FILTER (copies > 1) AS "unique_keys:*",
           count(*) - count(l_orderkey) AS "unexpected_nulls:l_orderkey",
           count(*) - count(l_linenumber) AS "unexpected_nulls:l_linenumber",
           count(*) - count(l_discount) AS "unexpected_nulls:l_discount",
           count(*) - count(l_returnflag) AS "unexpected_nulls:l_returnflag",
           count(*) - count(l_shipdate) AS "unexpected_nulls:l_shipdate",
           count(*) FILTER (l_discount < 0) AS "below_min:l_discount",
           count(*) FILTER (l_discount > 0.08) AS "above_max:l_discount",
           count(*) FILTER (l_returnflag NOT IN ('A', 'N', 'R')) AS "invalid_values:l_returnflag",
           count(*) FILTER (l_shipdate::DATE NOT BETWEEN '1995-02-01' AND '2001-06-30')
               AS "date_range:l_shipdate"
    FROM lines
)
SELECT split_part(fault, ':', 1) AS rule_name, split_part(fault, ':', 2) AS column_name,
       CASE WHEN rule_name = 'extra_columns' THEN 'warning' ELSE 'error' END AS severity,
       violations, violations = 0 AS passed,
       bool_and(passed OR severity = 'warning') OVER () AS dataset_valid
FROM counts UNPIVOT (violations FOR fault IN (COLUMNS(*)))
