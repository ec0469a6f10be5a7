WITH failed AS (
    SELECT DISTINCT orderid, requestid, bussinessrst AS code, started
    FROM accepted_records
    WHERE orderid <> '' AND NOT success
),
followed AS (
    SELECT
        f.code,
        count(later.started) > 0 AS retried,
        min(epoch_ms(later.started) - epoch_ms(f.started))
            FILTER (later.service = 'notify' AND later.success) AS wait_ms
    FROM failed f
    LEFT JOIN accepted_records later ON later.orderid = f.orderid AND later.started > f.started
    GROUP BY f.orderid, f.requestid, f.code
)
SELECT
    code,
    count(*) AS failed_tries,
    count(*) FILTER (retried) AS retried,
    count(*) FILTER (wait_ms <= 1800000) AS recovered,
    avg(wait_ms) FILTER (wait_ms <= 1800000) AS mean_recovery_ms
FROM followed
GROUP BY code
