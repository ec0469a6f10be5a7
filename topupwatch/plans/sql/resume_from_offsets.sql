SELECT
    topic,
    partition_no,
    coalesce(any_value(s.until_offset), min(offset_no)) AS from_offset,
    max(offset_no) + 1 AS until_offset,
    count(*) AS messages,
    count(*) FILTER (accepted AND service = 'notify' AND success) AS successes,
    coalesce(sum(fee) FILTER (accepted AND service = 'notify' AND success), 0) AS money
FROM screened m
LEFT JOIN stored_offsets s ON s.consumer_group = 'monitor' AND s.topic_partition = m.topic_partition
WHERE origin = 'messages' AND topic IN ('topup', 'topup-east') AND coalesce(offset_no >= s.until_offset, true)
GROUP BY topic, partition_no
