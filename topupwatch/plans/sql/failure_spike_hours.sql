WITH hourly AS (
    SELECT
        province, hour, date_trunc('hour', started) AS begins,
        count(*) AS cnt, count(*) FILTER (NOT success) AS failures
    FROM located_notifications
    GROUP BY ALL
),
based AS (
    SELECT
        h.province, h.hour, h.cnt, h.failures,
        coalesce(sum(b.cnt), 0)::BIGINT AS base_cnt,
        coalesce(sum(b.failures), 0)::BIGINT AS base_failures
    FROM hourly h
    LEFT JOIN hourly b
        ON b.province = h.province AND b.begins < h.begins AND b.begins >= h.begins - INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT *, failures >= 3 AND failures * base_cnt > 2 * base_failures * cnt AS spike FROM based
