WITH rewinds AS (
    SELECT
        commit_id, consumer_group, topic_partition, until_offset,
        lag(until_offset) OVER (PARTITION BY consumer_group, topic_partition ORDER BY commit_id) AS previous_offset
    FROM offset_commits
    QUALIFY until_offset < previous_offset
),
captured AS (
    SELECT DISTINCT
        topic_partition, offset_no, CASE WHEN accepted AND service = 'notify' AND success THEN fee END AS earned
    FROM screened
    WHERE origin = 'messages'
)
SELECT r.*, count(m.offset_no) AS replayed, coalesce(sum(earned), 0) AS money
FROM rewinds r
LEFT JOIN captured m
    ON m.topic_partition = r.topic_partition AND m.offset_no >= until_offset AND m.offset_no < previous_offset
GROUP BY ALL
