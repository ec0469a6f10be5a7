SELECT hour, count(*) AS cnt, sum(fee) AS money FROM record_notifications WHERE success GROUP BY hour
