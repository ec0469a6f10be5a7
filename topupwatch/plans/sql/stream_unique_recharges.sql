SELECT hour, count(*) AS cnt, sum(fee) AS money
FROM (SELECT DISTINCT hour, requestid, fee FROM message_notifications WHERE success)
GROUP BY hour
