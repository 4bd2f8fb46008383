WITH millionths AS (
    SELECT campana, cultivo, lote,
           sum(round(rinde_kg_ha * 1e6)::HUGEINT * round(superficie_ha * 1e6)::HUGEINT)
               // sum(round(superficie_ha * 1e6)::HUGEINT) AS mean
    FROM {clean_yield}
    WHERE lote IS NOT NULL AND cultivo IS NOT NULL AND rinde_kg_ha IS NOT NULL AND superficie_ha > 0
    GROUP BY ALL
)
SELECT campana, cultivo, lote, round(mean::BIGINT * 0.000001, 1)::DOUBLE AS yield_kg_ha,
       count(*) OVER peers AS peer_count, median(yield_kg_ha) OVER peers AS peer_median,
       rank() OVER (peers ORDER BY yield_kg_ha DESC) AS lot_rank,
       yield_kg_ha / nullif(peer_median, 0) AS yield_index
FROM millionths
WINDOW peers AS (PARTITION BY campana, cultivo)
