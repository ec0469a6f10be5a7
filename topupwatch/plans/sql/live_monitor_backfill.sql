WITH restated AS (
    SELECT * FROM message_notifications WHERE arrived_at < '2024-03-04' AND day NOT BETWEEN '20240228' AND '20240303'
    UNION ALL
    SELECT * FROM record_notifications WHERE day BETWEEN '20240228' AND '20240303'
),
phases AS (
    SELECT unnest(['restated', 'resumed']) AS phase, * FROM restated
    UNION ALL
    SELECT 'resumed', * FROM message_notifications WHERE arrived_at >= '2024-03-04'
)
SELECT
    phase,
    hour,
    count(*) FILTER (servicename = 'reChargeNotifyReq') AS orders,
    count(*) FILTER (NOT success AND province IS NOT NULL) AS failures,
    count(*) FILTER (success) AS successes,
    coalesce(sum(fee) FILTER (success), 0) AS money
FROM phases
GROUP BY phase, hour
HAVING orders + failures + successes > 0
