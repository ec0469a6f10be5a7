WITH RECURSIVE fit AS (
    SELECT
        0 AS step, province, channel, system,
        count(*) AS cnt, count(*) FILTER (NOT success) AS failures, count(*)::DOUBLE AS expected
    FROM located_notifications
    GROUP BY province, channel, system
    UNION ALL
    SELECT
        step + 1, province, channel, system, cnt, failures,
        coalesce(expected * sum(failures) OVER margin / nullif(sum(expected) OVER margin, 0), 0)
    FROM fit
    WHERE step < 30
    WINDOW margin AS (PARTITION BY [province, channel, system][step % 3 + 1])
)
SELECT * EXCLUDE (step) FROM fit WHERE step = 30
