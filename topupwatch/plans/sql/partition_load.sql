WITH intervals AS (
    SELECT topic, partition_no, time_bucket(INTERVAL 10 SECOND, arrived_at) AS begins, count(DISTINCT offset_no) AS n
    FROM recharge_messages
    GROUP BY ALL
)
SELECT
    topic,
    partition_no,
    sum(n)::BIGINT AS messages,
    sum(n) / sum(sum(n)) OVER (PARTITION BY topic) AS topic_share,
    max(n) AS peak_messages,
    first(begins ORDER BY n DESC, begins) AS peak_at,
    max(n) / 10 AS peak_rate
FROM intervals
GROUP BY topic, partition_no
