SELECT cultivo, metric, count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(rinde_kg_ha) < max(rinde_kg_ha)
            THEN corr(rinde_kg_ha, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(rinde_kg_ha, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(rinde_kg_ha, x) END AS intercept
FROM {gold_preharvest_weather}
UNPIVOT (x FOR metric IN (avg_temp_max, avg_temp_min, total_precip_mm, avg_humedad_pct))
WHERE cultivo IS NOT NULL AND rinde_kg_ha IS NOT NULL AND dias_con_datos_clima >= 100
GROUP BY cultivo, metric
