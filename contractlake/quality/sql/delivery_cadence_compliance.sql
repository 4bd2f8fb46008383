WITH messages AS (
    SELECT 'yield' AS dataset, 24 AS allowed, NULL::VARCHAR AS lote,
           timezone('UTC', received_at) AS received, on_day
    FROM {judged_yield} WHERE source = 'feed'
    UNION ALL
    SELECT 'weather', 12, unnest([lote, NULL]), timezone('UTC', received_at), on_day
    FROM {judged_weather} WHERE source = 'feed'
), cadences(freshness, unit, days) AS (
    VALUES ('daily', 'day', 1), ('weekly', 'week', 7)
), feeds AS (
    SELECT dataset, allowed, min(received) AS opened, max(received) AS closed FROM messages GROUP BY ALL
), periods AS (
    SELECT *, unnest(generate_series(date_trunc(unit, opened), closed, to_days(days))) AS start
    FROM feeds, cadences
), due AS (
    SELECT dataset, freshness, start, start + to_days(days) + to_hours(allowed) AS deadline
    FROM periods WHERE start >= opened AND deadline <= closed
), delivered AS (
    SELECT dataset, freshness, coalesce(lote, '') AS sender,
           date_trunc(unit, on_day::TIMESTAMP) AS start, min(received) AS received
    FROM messages, cadences GROUP BY ALL
), senders AS (
    SELECT dataset, freshness, lote, coalesce(lote, '') AS sender
    FROM (SELECT dataset, lote FROM messages UNION VALUES ('yield', NULL), ('weather', NULL)), cadences
)
SELECT dataset, freshness, lote, count(deadline) AS due_periods,
       count(*) FILTER (received <= deadline) AS on_time_periods,
       count(*) FILTER (received > deadline) AS late_periods,
       count(deadline) FILTER (received IS NULL) AS missed_periods,
       late_periods + missed_periods = 0 AS passed
FROM senders
LEFT JOIN due USING (dataset, freshness)
LEFT JOIN delivered USING (dataset, freshness, sender, start)
GROUP BY dataset, freshness, lote
