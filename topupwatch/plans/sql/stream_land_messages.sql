SELECT DISTINCT
    topic,
    partition_no,
    offset_no,
    arrived_at::DATE AS arrival_date,
    CASE WHEN malformed THEN 'malformed' WHEN accepted THEN 'accepted' ELSE 'other' END AS status,
    requestid AS requestId
FROM screened
WHERE origin = 'messages'
