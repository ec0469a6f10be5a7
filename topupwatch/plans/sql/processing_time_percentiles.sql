SELECT
    day,
    province,
    count(*) AS cnt,
    list(elapsed ORDER BY elapsed)[(count(*) * 50 + 99) // 100] AS p50_ms,
    list(elapsed ORDER BY elapsed)[(count(*) * 90 + 99) // 100] AS p90_ms,
    list(elapsed ORDER BY elapsed)[(count(*) * 99 + 99) // 100] AS p99_ms,
    max(elapsed) AS max_ms,
    avg((elapsed <= 60000)::INTEGER) AS within_minute
FROM located_notifications
WHERE elapsed >= 0
GROUP BY day, province
