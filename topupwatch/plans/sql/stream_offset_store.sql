WITH reached AS (
    SELECT
        'monitor' AS consumer_group,
        topic || '-' || partition_no AS topic_partition,
        max(offset_no) + 1 AS until_offset
    FROM recharge_messages
    GROUP BY topic, partition_no
)
SELECT *, true AS written FROM reached
UNION ALL
SELECT *, false FROM stored_offsets ANTI JOIN reached USING (consumer_group, topic_partition)
