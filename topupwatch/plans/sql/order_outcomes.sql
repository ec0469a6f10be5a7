SELECT
    orderid,
    count(DISTINCT requestid) AS tries,
    min(start) AS first_start,
    bool_or(service = 'send') AS requested,
    CASE
        WHEN bool_or(service = 'notify' AND success) THEN 'succeeded'
        WHEN bool_or(service = 'notify') THEN 'failed'
        WHEN bool_or(success) THEN 'pending'
        ELSE 'refused'
    END AS status,
    epoch_ms(min(notified) FILTER (service = 'notify' AND success)) - epoch_ms(min(started)) AS settle_ms
FROM accepted_records
WHERE orderid <> ''
GROUP BY orderid
