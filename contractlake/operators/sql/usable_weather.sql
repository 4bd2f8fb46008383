-- The typed weather rows that cleaning does not drop.
SELECT source, message_id, received_at, on_day AS fecha, lote,
       high AS temp_max, low AS temp_min, rain AS precipitacion_mm, humidity AS humedad_pct
FROM {judged_weather}
WHERE failed_column IS NULL
