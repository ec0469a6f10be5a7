WITH seen AS (
    SELECT
        *,
        topic || '-' || partition_no AS topic_partition,
        unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group
    FROM (SELECT DISTINCT topic, partition_no, offset_no, arrived_at FROM recharge_messages)
)
SELECT
    consumer_group,
    topic,
    partition_no,
    until_offset AS stored_offset,
    max(offset_no) + 1 AS end_offset,
    count(*) FILTER (coalesce(offset_no >= until_offset, true)) AS unread,
    min(arrived_at) FILTER (coalesce(offset_no >= until_offset, true)) AS oldest_unread,
    ceil(unread / 1200)::BIGINT AS batches_needed
FROM seen LEFT JOIN stored_offsets USING (consumer_group, topic_partition)
GROUP BY 1, 2, 3, 4
