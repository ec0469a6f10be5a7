SELECT
    orderid AS orderId,
    CASE WHEN service = 'notify'
        THEN if(success, 'succeeded', 'failed')
        ELSE if(success, 'forwarded', 'refused')
    END AS status,
    start AS last_start,
    count(*) OVER (PARTITION BY orderid) AS records
FROM accepted_messages
WHERE orderid <> ''
QUALIFY row_number() OVER (
    PARTITION BY orderid
    ORDER BY start DESC, if(service = 'notify', notified, NULL) DESC NULLS LAST, success DESC
) = 1
