SELECT cultivo, count(*) AS harvests, count(DISTINCT lote) AS lots,
       sum(superficie_ha) FILTER (rinde_kg_ha IS NOT NULL AND superficie_ha > 0) AS area_ha,
       sum(rinde_kg_ha * superficie_ha / 1000) FILTER (superficie_ha > 0) AS production_t,
       production_t * 1000 / area_ha AS yield_kg_ha,
       avg(rinde_por_mm_precip) AS avg_yield_per_mm
FROM {gold_yield_weather}
GROUP BY cultivo
