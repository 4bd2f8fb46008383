WITH contracts AS (
    SELECT * FROM contract_versions JOIN {declared_columns} USING (dataset)
), findings AS (
    SELECT contract_id, column_id, column_name, rule_name, sum(n)::BIGINT AS violations
    FROM {stored_offences}
    GROUP BY ALL
    UNION ALL
    SELECT contract_id, column_id, column_name, 'missing_columns', 1
    FROM contracts JOIN contract_columns USING (contract_id)
    WHERE NOT list_contains(declared, column_name)
    UNION ALL
    SELECT contract_id, NULL, column_name, 'extra_columns', 1
    FROM (SELECT contract_id, unnest(declared) AS column_name FROM contracts)
    ANTI JOIN contract_columns USING (contract_id, column_name)
)
SELECT contract_id, column_id, column_name, rule_name,
       CASE WHEN rule_name = 'extra_columns' THEN 'warning' ELSE 'error' END AS severity,
       violations,
       bool_and(severity = 'warning') OVER (PARTITION BY contract_id) AS contract_valid
FROM findings
