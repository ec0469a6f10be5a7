WITH backlog AS (
    SELECT DISTINCT topic, partition_no, offset_no, if(accepted AND service = 'notify' AND success, fee, NULL) AS earned
    FROM screened
    WHERE origin = 'messages'
),
ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS place,
        count(*) OVER (PARTITION BY topic, partition_no) AS total
    FROM backlog
)
SELECT
    (place - 1) // 1200 + 1 AS batch_no,
    topic,
    partition_no,
    min(offset_no) AS from_offset,
    max(offset_no) + 1 AS until_offset,
    count(*) AS messages,
    min(total - place) AS remaining,
    count(earned) AS successes,
    coalesce(sum(earned), 0) AS money
FROM ranked
GROUP BY 1, 2, 3
