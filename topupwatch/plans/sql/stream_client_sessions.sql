WITH paused AS (
    SELECT *, epoch_ms(started) - epoch_ms(lag(started) OVER (PARTITION BY clientip ORDER BY start)) AS pause_ms
    FROM accepted_messages
    WHERE service = 'send' AND clientip <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY clientip ORDER BY start) AS session_no
    FROM paused
)
SELECT
    clientip AS clientIp,
    min(start) AS first_start,
    max(start) AS last_start,
    count(*) AS requests,
    count(*) FILTER (NOT success) AS failures,
    coalesce(sum(fee) FILTER (success), 0) AS money
FROM numbered
GROUP BY clientip, session_no
