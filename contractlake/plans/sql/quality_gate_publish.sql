SELECT campana, count(*) AS clean_rows,
       nullif(concat_ws(
           ',',
           CASE WHEN min(superficie_ha) < 0 THEN 'below_min' END,
           CASE WHEN bool_or(year(fecha_cosecha) NOT BETWEEN 2020 AND 2026) THEN 'date_range' END,
           CASE WHEN bool_or(cultivo NOT IN ('soja', 'maíz', 'trigo', 'girasol', 'cebada'))
                THEN 'invalid_values' END,
           CASE WHEN least(count(lote), count(cultivo), count(rinde_kg_ha), count(superficie_ha))
                     < 0.95 * count(*) THEN 'null_percentage' END,
           CASE WHEN least(count(lote), count(cultivo), count(superficie_ha)) < count(*)
                THEN 'unexpected_nulls' END
       ), '') AS failed_checks,
       failed_checks IS NULL AS published,
       CASE WHEN published THEN clean_rows ELSE 0 END AS published_rows
FROM {clean_yield}
GROUP BY campana
