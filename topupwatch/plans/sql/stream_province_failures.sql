SELECT hour, province, count(*) AS cnt
FROM message_notifications
WHERE NOT success AND province IS NOT NULL
GROUP BY ALL
