WITH counted AS (SELECT * FROM message_notifications WHERE servicename = 'reChargeNotifyReq')
SELECT day, minute[9:] AS field, count(*) AS total, NULL::DOUBLE AS money FROM counted GROUP BY 1, 2
UNION ALL
SELECT day, 'rechargeCount', count(*), NULL FROM counted GROUP BY 1
UNION ALL
SELECT day, 'rechargeTime', sum(elapsed_raw)::BIGINT, NULL FROM counted GROUP BY 1
UNION ALL
SELECT day, 'successRechargeCount', count(*), NULL FROM counted WHERE success GROUP BY 1
UNION ALL
SELECT day, 'rechargeMoney', NULL, sum(fee) FROM counted WHERE success GROUP BY 1
