SELECT
    hour,
    service,
    system,
    count(*) AS calls,
    count(*) FILTER (interfacrst <> '0000') AS errors,
    avg((interfacrst <> '0000')::INTEGER) AS error_rate,
    avg(epoch_ms(times[4]) - epoch_ms(times[3])) FILTER (times[4] >= times[3]) AS mean_call_ms
FROM screened
WHERE origin = 'records' AND service IS NOT NULL AND interfacrst IS NOT NULL AND started IS NOT NULL
GROUP BY ALL
