SELECT hour, count(*) AS cnt, sum(fee) AS money FROM message_notifications WHERE success GROUP BY hour
