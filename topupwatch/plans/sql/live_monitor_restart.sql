WITH phases AS (
    SELECT 'stopped' AS phase, * FROM message_notifications WHERE arrived_at < TIMESTAMP '2024-03-04'
    UNION ALL
    SELECT 'resumed', * FROM message_notifications
)
SELECT
    phase,
    day,
    count(*) FILTER (servicename = 'reChargeNotifyReq') AS rechargeCount,
    count(*) FILTER (NOT success AND province IS NOT NULL) AS failures,
    count(*) FILTER (success) AS successes,
    coalesce(sum(fee) FILTER (success), 0) AS money
FROM phases
GROUP BY phase, day
