WITH signs AS (
    SELECT lote, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY lote ORDER BY received_at) AS resumed_at
    FROM weather_feed
    WHERE lote <> ''
), measured AS (
    SELECT *,
           (epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM weather_feed)))
            - epoch_us(silent_from)) / 3600e6 AS silent_hours
    FROM signs
)
SELECT * FROM measured WHERE silent_hours > 36
