-- Messages delete nothing, so every stored row still has its key in merged gold.
WITH stored AS {gold_rows},
fresh AS {merged_gold},
counted AS (
    SELECT campana, count(*) FILTER (kind = 'stored') AS stored_rows,
           count(*) FILTER (kind = 'fresh') AS fresh_rows,
           count(*) FILTER (kind = 'both') AS current_rows
    FROM (
        SELECT campana, 'stored' AS kind FROM stored
        UNION ALL
        SELECT campana, 'fresh' FROM fresh
        UNION ALL
        SELECT campana, 'both' FROM (FROM stored INTERSECT FROM fresh)
    )
    GROUP BY campana
)
SELECT campana, current_rows,
       stored_rows - current_rows AS outdated_rows,
       fresh_rows - stored_rows AS missing_rows,
       0::BIGINT AS orphaned_rows,
       current_rows = fresh_rows AS up_to_date
FROM counted
