SELECT day, minute[9:] AS field, count(*) AS total, NULL::DOUBLE AS money FROM overview_notifications GROUP BY 1, 2
UNION ALL
SELECT day, 'rechargeCount', count(*), NULL FROM overview_notifications GROUP BY 1
UNION ALL
SELECT day, 'rechargeTime', sum(elapsed_raw)::DECIMAL(38, 0), NULL FROM overview_notifications GROUP BY 1
UNION ALL
SELECT day, 'successRechargeCount', count(*), NULL FROM overview_notifications WHERE success GROUP BY 1
UNION ALL
SELECT day, 'rechargeMoney', NULL, sum(fee) FROM overview_notifications WHERE success GROUP BY 1
