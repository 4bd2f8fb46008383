WITH messages AS (
    SELECT 'yield' AS dataset, 24 AS allowed, message_id, received_at, on_day
    FROM {judged_yield} WHERE source = 'feed'
    UNION
    SELECT 'weather', 12, message_id, received_at, on_day
    FROM {judged_weather} WHERE source = 'feed'
), delays AS (
    SELECT dataset, allowed, timezone('UTC', received_at)::DATE AS received_day,
           CASE WHEN on_day IS NOT NULL
                THEN greatest(epoch_us(received_at) - epoch_us(on_day + 1), 0) / 3600e6 END AS hours
    FROM messages
)
SELECT dataset, received_day, count(*) AS messages, count(*) - count(hours) AS undated,
       count(*) FILTER (hours > allowed) AS late_messages,
       median(hours) AS median_delay_hours, max(hours) AS max_delay_hours
FROM delays
GROUP BY ALL
