WITH hourly AS (
    SELECT province, hour, date_trunc('hour', started) AS begins, count(*) AS cnt, sum(fee) AS money
    FROM located_notifications
    WHERE success
    GROUP BY ALL
)
SELECT
    h.* EXCLUDE (begins),
    d.money AS money_day_before,
    w.money AS money_week_before,
    CASE WHEN d.money > 0 THEN h.money / d.money END AS day_ratio,
    CASE WHEN w.money > 0 THEN h.money / w.money END AS week_ratio
FROM hourly h
LEFT JOIN hourly d ON d.province = h.province AND d.begins = h.begins - INTERVAL 24 HOUR
LEFT JOIN hourly w ON w.province = h.province AND w.begins = h.begins - INTERVAL 168 HOUR
