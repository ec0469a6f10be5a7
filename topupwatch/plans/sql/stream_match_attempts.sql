SELECT DISTINCT
    r.requestid AS requestId,
    r.arrived_at AS request_arrived,
    n.arrived_at AS notify_arrived,
    n.bussinessrst AS result,
    (epoch_us(n.arrived_at) - epoch_us(r.arrived_at)) // 1000 AS wait_ms
FROM (SELECT DISTINCT requestid, arrived_at FROM accepted_messages WHERE service = 'send') r
JOIN message_notifications n ON n.requestid = r.requestid
WHERE abs(epoch_us(n.arrived_at) - epoch_us(r.arrived_at)) <= 600000000
