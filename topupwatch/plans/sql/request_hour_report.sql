SELECT province, hour, count(*) AS recharge_cnt, sum(fee) AS money
FROM line_requests
WHERE success
GROUP BY ALL
