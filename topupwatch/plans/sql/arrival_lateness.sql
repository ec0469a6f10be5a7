SELECT
    topic,
    arrived_at::DATE AS arrival_date,
    count(*) AS cnt,
    count(*) FILTER (late_ms > 60000) AS over_minute,
    count(*) FILTER (late_ms > 3600000) AS over_hour,
    count(*) FILTER (late_ms > 86400000) AS over_day,
    max(late_ms) AS max_late_ms
FROM (
    SELECT *, epoch_ms(date_trunc('millisecond', arrived_at)) - epoch_ms(started) AS late_ms
    FROM message_notifications
)
GROUP BY ALL
