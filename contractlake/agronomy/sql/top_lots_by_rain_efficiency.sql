WITH best AS (
    SELECT DISTINCT ON (campana, cultivo, lote) *
    FROM {gold_rows}
    WHERE cultivo IS NOT NULL AND rinde_por_mm_precip IS NOT NULL
    ORDER BY rinde_por_mm_precip DESC, fecha_cosecha
)
SELECT campana, cultivo,
       (row_number() OVER (PARTITION BY campana, cultivo ORDER BY rinde_por_mm_precip DESC, lote))::INT
           AS lot_rank,
       lote, fecha_cosecha, rinde_kg_ha, total_precip_mm, rinde_por_mm_precip
FROM best
QUALIFY lot_rank <= 10
