WITH contracts AS (
    SELECT contract_id, dataset,
           lag(contract_id) OVER (PARTITION BY dataset ORDER BY contract_id) AS previous_id
    FROM contract_versions
), extract_rows AS MATERIALIZED {extract_rows},
rejected AS (
    SELECT DISTINCT contract_id, row_id
    FROM (
        SELECT row_id, dataset, unnest(declared) AS column_name, coalesce(unnest(cells), '') AS cell
        FROM extract_rows JOIN {declared_columns} USING (dataset)
    )
    JOIN (
        SELECT contract_id, dataset, column_name, coalesce(cell, '') AS cell
        FROM {stored_offences} JOIN contracts USING (contract_id)
    ) USING (dataset, column_name, cell)
), verdicts AS (
    SELECT c.contract_id, previous_id, copies, now.row_id IS NOT NULL AS is_rejected,
           CASE WHEN previous_id IS NOT NULL THEN earlier.row_id IS NOT NULL END AS was_rejected
    FROM contracts AS c
    JOIN extract_rows AS r USING (dataset)
    LEFT JOIN rejected AS now ON now.contract_id = c.contract_id AND now.row_id = r.row_id
    LEFT JOIN rejected AS earlier ON earlier.contract_id = previous_id AND earlier.row_id = r.row_id
    UNION ALL
    -- A row of no copies keeps the contracts of an empty extract in the result.
    SELECT contract_id, previous_id, 0, false, CASE WHEN previous_id IS NOT NULL THEN false END
    FROM contracts JOIN {declared_columns} USING (dataset)
)
SELECT contract_id, previous_id,
       sum(copies * (NOT is_rejected)::INT)::BIGINT AS accepted_rows,
       sum(copies * is_rejected::INT)::BIGINT AS rejected_rows,
       sum(copies * (is_rejected > was_rejected)::INT)::BIGINT AS newly_rejected,
       sum(copies * (is_rejected < was_rejected)::INT)::BIGINT AS newly_accepted
FROM verdicts
GROUP BY ALL
