SELECT
    requestid AS requestId,
    min(arrived_at) FILTER (service = 'send' AND success) AS request_arrived,
    min(arrived_at) FILTER (service = 'notify') AS answered_at
FROM accepted_messages
GROUP BY 1
HAVING coalesce(answered_at > request_arrived + INTERVAL 5 MINUTE, true)
    AND request_arrived + INTERVAL 5 MINUTE < (SELECT max(arrived_at) FROM recharge_messages)
