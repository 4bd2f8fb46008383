-- Every stored spelling of a lot, with the one that has most clean rows.
SELECT lote AS spelling,
       first(lote) OVER (
           PARTITION BY translate(trim(lote, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz')
           ORDER BY count(*) DESC, lote
       ) AS right_lote
FROM (SELECT lote FROM {clean_yield} UNION ALL SELECT lote FROM {clean_weather})
GROUP BY lote
