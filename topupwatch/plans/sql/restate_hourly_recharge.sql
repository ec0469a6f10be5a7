SELECT hour, count(*) AS cnt, sum(fee) AS money, true AS restated
FROM record_notifications
WHERE success
GROUP BY hour
UNION ALL
SELECT hour_key, cnt, money, false
FROM stored_recharge_hour
WHERE left(hour_key, 8) NOT IN (SELECT day FROM record_notifications WHERE success)
