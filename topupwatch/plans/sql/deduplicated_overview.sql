WITH marked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY requestid ORDER BY notified DESC, record_id DESC) = 1 AS is_final,
        count(DISTINCT success) OVER (PARTITION BY requestid) = 2 AS disputed
    FROM overview_notifications
)
SELECT
    day,
    count(*) AS records,
    coalesce(sum(fee) FILTER (success), 0) AS logged_money,
    count(*) FILTER (is_final) AS tries,
    count(*) FILTER (is_final AND success) AS successes,
    coalesce(sum(fee) FILTER (is_final AND success), 0) AS money,
    count(*) FILTER (is_final AND disputed) AS conflicting
FROM marked
GROUP BY day
