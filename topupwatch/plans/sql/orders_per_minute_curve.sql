WITH counts AS (SELECT day, minute[9:] AS minute, count(*) AS cnt FROM overview_notifications GROUP BY 1, 2),
calendar AS (
    SELECT day, printf('%02d%02d', i // 60, i % 60) AS minute
    FROM (SELECT day, unnest(range(1440)) AS i FROM (SELECT DISTINCT day FROM counts))
),
curve AS (SELECT day, minute, coalesce(cnt, 0) AS cnt FROM calendar LEFT JOIN counts USING (day, minute))
SELECT
    *,
    (sum(cnt) OVER (PARTITION BY day ORDER BY minute))::BIGINT AS running_cnt,
    avg(cnt) OVER (PARTITION BY day ORDER BY minute ROWS 14 PRECEDING) AS moving_avg
FROM curve
