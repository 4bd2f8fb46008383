WITH lines AS (
    SELECT * REPLACE (
        nullif(l_discount::VARCHAR, 'nan')::DOUBLE AS l_discount,
        nullif(l_returnflag, '') AS l_returnflag
    ), count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS copies
    FROM lineitem
), declared(name) AS (
    VALUES ('l_orderkey'), ('l_linenumber'), ('l_discount'), ('l_returnflag'), ('l_shipdate'),
           ('l_shipmode')
), present(name) AS (
    SELECT column_name FROM (DESCRIBE lineitem)
), offences(rule_name, column_name, bad_text, bad_number, limit_value, expected) AS (
    SELECT 'missing_columns', name, NULL::VARCHAR, NULL::DOUBLE, NULL::DOUBLE, NULL::VARCHAR
    FROM declared ANTI JOIN present USING (name)
    UNION ALL
    SELECT 'extra_columns', name, NULL, NULL, NULL, NULL FROM present ANTI JOIN declared USING (name)
    UNION ALL
    SELECT 'unexpected_nulls', name, NULL, NULL, NULL, NULL
    FROM (SELECT COLUMNS('^l_') IS NULL FROM lines) UNPIVOT (is_null FOR name IN (COLUMNS(*)))
    WHERE is_null AND name IN (FROM declared)
    UNION ALL
    SELECT 'unique_keys', '*', NULL, NULL, NULL, 'l_orderkey,l_linenumber' FROM lines WHERE copies > 1
    UNION ALL
    SELECT 'below_min', 'l_discount', NULL, l_discount, 0, NULL FROM lines WHERE l_discount < 0
    UNION ALL
    SELECT 'above_max', 'l_discount', NULL, l_discount, 0.08, NULL FROM lines WHERE l_discount > 0.08
    UNION ALL
    SELECT 'invalid_values', 'l_returnflag', l_returnflag, NULL, NULL, 'A,N,R'
    FROM lines WHERE l_returnflag NOT IN ('A', 'N', 'R')
    UNION ALL
    SELECT 'date_range', 'l_shipdate', l_shipdate::DATE::VARCHAR, NULL, NULL, '1995-02-01,2001-06-30'
    FROM lines WHERE l_shipdate::DATE NOT BETWEEN '1995-02-01' AND '2001-06-30'
)
SELECT rule_name, column_name, bad_text, bad_number,
       if(rule_name = 'extra_columns', 'warning', 'error') AS severity, count(*) AS violations,
       limit_value, expected
FROM offences
GROUP BY ALL
