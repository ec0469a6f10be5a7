WITH unread AS (
    SELECT m.*
    FROM message_notifications m
    LEFT JOIN stored_offsets s ON s.consumer_group = 'monitor' AND s.topic_partition = m.topic_partition
    WHERE coalesce(offset_no >= until_offset, true)
),
counted AS (
    SELECT * FROM unread WHERE servicename = 'reChargeNotifyReq' UNION ALL SELECT * FROM overview_notifications
),
parts(target, bucket, item, total, money) AS (
    SELECT 'overview', day, unnest([minute[9:], 'rechargeCount']), 1::BIGINT, NULL::DOUBLE FROM counted
    UNION ALL SELECT 'overview', day, 'rechargeTime', elapsed_raw, NULL FROM counted
    UNION ALL SELECT 'overview', day, 'successRechargeCount', 1, NULL FROM counted WHERE success
    UNION ALL SELECT 'overview', day, 'rechargeMoney', NULL, fee FROM counted WHERE success
    UNION ALL SELECT 'failprovince', hour, province, 1, NULL FROM unread WHERE NOT success AND province IS NOT NULL
    UNION ALL SELECT 'failprovince', hour_key, province, cnt, NULL FROM stored_failprovince
    UNION ALL SELECT 'recharge_hour', hour, '', 1, fee FROM unread WHERE success
    UNION ALL SELECT 'recharge_hour', hour_key, '', cnt, money FROM stored_recharge_hour
)
SELECT target, bucket, item, sum(total)::DECIMAL(38, 0) AS total, sum(money) AS money FROM parts GROUP BY ALL
