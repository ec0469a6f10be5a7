WITH bursts AS (
    SELECT
        clientip,
        start,
        count(*) OVER (PARTITION BY clientip ORDER BY epoch_ms(started) RANGE 599999 PRECEDING) AS burst
    FROM (
        SELECT DISTINCT clientip, requestid, start, started
        FROM accepted_records
        WHERE service = 'send' AND clientip <> ''
    )
)
SELECT
    clientip,
    max(burst) AS peak_tries,
    first(start ORDER BY burst DESC, start) AS peak_at,
    count(*) AS tries
FROM bursts
GROUP BY clientip
HAVING max(burst) >= 5
