SELECT ['season_crop', 'season', 'crop', 'total'][grouping(campana, cultivo) + 1] AS grain,
       campana, cultivo, count(*) AS harvests, count(DISTINCT lote) AS lots,
       sum(superficie_ha) AS area_ha, sum(rinde_kg_ha * superficie_ha) / 1000 AS production_t,
       weighted_avg(rinde_kg_ha, superficie_ha) AS yield_kg_ha
FROM {clean_yield}
WHERE rinde_kg_ha IS NOT NULL AND superficie_ha > 0
GROUP BY CUBE (campana, cultivo)
HAVING count(*) > 0
