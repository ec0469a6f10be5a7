WITH landed AS (
    SELECT DISTINCT
        topic,
        partition_no,
        offset_no,
        arrived_at::DATE AS arrival_date,
        if(accepted AND service = 'notify' AND success, fee, NULL) AS earned,
        coalesce(offset_no < until_offset AND max(arrived_at::DATE) OVER () - arrived_at::DATE > 7, false) AS expires
    FROM screened m
    LEFT JOIN stored_offsets s ON s.consumer_group = 'monitor' AND s.topic_partition = m.topic_partition
    WHERE origin = 'messages'
)
SELECT
    topic,
    partition_no,
    arrival_date,
    count(*) FILTER (expires) AS expired,
    count(*) FILTER (NOT expires) AS kept,
    min(offset_no) FILTER (NOT expires) AS first_kept,
    count(earned) AS successes,
    coalesce(sum(earned), 0) AS money
FROM landed
GROUP BY 1, 2, 3
