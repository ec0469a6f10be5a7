WITH successes AS (
    SELECT hour, fee, started, arrived_at::DATE AS batch, date_trunc('hour', started) + INTERVAL 3 HOUR AS closes
    FROM message_notifications
    WHERE success
),
timed AS (
    SELECT *, coalesce(closes <= (SELECT max(started) FROM successes e WHERE e.batch < s.batch), false) AS late
    FROM successes s
    WHERE closes <= (SELECT max(started) FROM successes)
)
SELECT
    hour,
    count(*) FILTER (NOT late) AS cnt,
    coalesce(sum(fee) FILTER (NOT late), 0) AS money,
    count(*) FILTER (late) AS late_cnt,
    coalesce(sum(fee) FILTER (late), 0) AS late_money
FROM timed
GROUP BY hour
