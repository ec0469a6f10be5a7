SELECT
    grouping(n.day, n.province, n.channel)::INTEGER AS level,
    coalesce(n.day, '*') AS day,
    coalesce(n.province, '*') AS province,
    coalesce(n.channel, '*') AS channel,
    count(*) AS cnt,
    count(DISTINCT nullif(orderid, '')) AS orders,
    count(*) FILTER (success) AS successes,
    coalesce(sum(fee) FILTER (success), 0) AS money,
    avg(elapsed) AS mean_elapsed_ms
FROM located_notifications n
GROUP BY CUBE (n.day, n.province, n.channel)
HAVING count(*) > 0
