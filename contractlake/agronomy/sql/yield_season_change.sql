WITH seasons AS (
    SELECT lote, cultivo, campana, weighted_avg(rinde_kg_ha, superficie_ha) AS yield_kg_ha
    FROM {clean_yield}
    WHERE lote IS NOT NULL AND cultivo IS NOT NULL AND rinde_kg_ha IS NOT NULL
      AND superficie_ha > 0 AND regexp_full_match(campana, '\d{4}')
    GROUP BY lote, cultivo, campana
)
SELECT *, lag(campana) OVER in_order AS previous_campana,
       lag(yield_kg_ha) OVER in_order AS previous_yield_kg_ha,
       yield_kg_ha / nullif(previous_yield_kg_ha, 0) AS yield_ratio
FROM seasons
WINDOW in_order AS (PARTITION BY lote, cultivo ORDER BY campana)
