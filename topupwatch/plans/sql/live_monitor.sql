WITH counted AS (SELECT * FROM message_notifications WHERE servicename = 'reChargeNotifyReq'),
hashes AS (
    SELECT day, minute[9:] AS field, count(*) AS total, NULL::DOUBLE AS money FROM counted GROUP BY 1, 2
    UNION ALL
    SELECT day, 'rechargeCount', count(*), NULL FROM counted GROUP BY 1
    UNION ALL
    SELECT day, 'rechargeTime', sum(elapsed_raw)::BIGINT, NULL FROM counted GROUP BY 1
    UNION ALL
    SELECT day, 'successRechargeCount', count(*), NULL FROM counted WHERE success GROUP BY 1
    UNION ALL
    SELECT day, 'rechargeMoney', NULL, sum(fee) FROM counted WHERE success GROUP BY 1
),
leaders AS (
    SELECT
        province,
        printf('%.1f', ((count(*) FILTER (success))::FLOAT / (count(*))::FLOAT)::DOUBLE) AS successRate,
        count(*) AS cnt
    FROM message_notifications
    WHERE province IS NOT NULL
    GROUP BY province
    ORDER BY cnt DESC, province
    LIMIT 10
)
SELECT 'overview' AS target, day AS bucket, field AS item, total, money, NULL::VARCHAR AS rate FROM hashes
UNION ALL
SELECT 'provinceTop10', '', province, cnt, NULL, successRate FROM leaders
UNION ALL
SELECT 'failprovince', hour, province, count(*), NULL, NULL
FROM message_notifications WHERE NOT success AND province IS NOT NULL GROUP BY hour, province
UNION ALL
SELECT 'recharge_hour', hour, '', count(*), sum(fee), NULL
FROM message_notifications WHERE success GROUP BY hour
UNION ALL
SELECT 'offsets', 'monitor', topic || '-' || partition_no, max(offset_no) + 1, NULL, NULL
FROM recharge_messages GROUP BY topic, partition_no
