WITH running AS (
    SELECT
        arrived_at::DATE AS batch_date,
        province,
        (sum(count(*)) OVER so_far)::BIGINT AS cnt,
        sum(count(*) FILTER (success)) OVER so_far AS successes
    FROM message_notifications
    WHERE province IS NOT NULL
    GROUP BY 1, 2
    WINDOW so_far AS (PARTITION BY province ORDER BY arrived_at::DATE)
),
written AS (
    SELECT * FROM running QUALIFY row_number() OVER (PARTITION BY batch_date ORDER BY cnt DESC, province) <= 10
)
SELECT province, printf('%.1f', (successes::FLOAT / cnt::FLOAT)::DOUBLE) AS successRate, cnt, batch_date
FROM written
QUALIFY batch_date = max(batch_date) OVER (PARTITION BY province)
