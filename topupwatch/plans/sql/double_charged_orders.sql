WITH charged AS (
    SELECT orderid, requestid, max(fee) AS worth, min(requestid) OVER (PARTITION BY orderid) AS first_requestid
    FROM record_notifications
    WHERE success AND orderid <> ''
    GROUP BY orderid, requestid
)
SELECT
    orderid,
    count(*) AS charges,
    sum(worth) AS money,
    first_requestid,
    sum(worth) FILTER (requestid <> first_requestid) AS refund
FROM charged
GROUP BY orderid, first_requestid
HAVING count(*) > 1
