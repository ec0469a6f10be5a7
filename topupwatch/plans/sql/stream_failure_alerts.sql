WITH placed AS (
    SELECT province, success, time_bucket(INTERVAL 5 MINUTE, started) - to_minutes(unnest([0, 5])) AS begins
    FROM message_notifications
    WHERE province IS NOT NULL
)
SELECT
    province,
    lpad(strftime(begins, '%Y%m%d%H%M'), 12, '0') AS window_start,
    count(*) AS cnt,
    count(*) FILTER (NOT success) AS failures,
    failures / cnt AS failure_rate
FROM placed
GROUP BY 1, 2
HAVING failures >= 3 AND 10 * failures >= 3 * cnt
