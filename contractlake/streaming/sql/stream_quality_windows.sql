SELECT to_timestamp(floor((epoch(received_at) - 21600) / 86400) * 86400 + 21600) AS window_start,
       count(*) AS messages,
       count(*) FILTER (len(faults) > 0) AS invalid_messages,
       count(failed_column) AS dropped_messages,
       100 * (messages - least(count(fecha), count(lote), count(temp_max), count(temp_min),
                               count(precipitacion_mm), count(humedad_pct))) / messages
           AS worst_null_pct,
       worst_null_pct <= 10 AS null_check_passed
FROM (SELECT DISTINCT ON (message_id) * FROM {judged_weather} WHERE source = 'feed')
GROUP BY window_start
