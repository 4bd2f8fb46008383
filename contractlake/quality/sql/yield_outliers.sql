WITH rated AS (
    SELECT *, round(rinde_kg_ha * 1e6) AS units,
           quantile_cont(units, 0.25) OVER peers AS low, quantile_cont(units, 0.75) OVER peers AS high
    FROM {clean_yield}
    WHERE cultivo IS NOT NULL AND rinde_kg_ha IS NOT NULL
    WINDOW peers AS (PARTITION BY campana, cultivo)
)
SELECT campana, lote, fecha_cosecha, cultivo, rinde_kg_ha, low / 1e6 AS q1, high / 1e6 AS q3,
       CASE WHEN units < low THEN 'low' ELSE 'high' END AS side
FROM rated
WHERE units NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
