SELECT
    arrived_at::DATE AS arrival_date,
    topic,
    reject_reason,
    count(*) AS cnt,
    count(*) / sum(count(*)) OVER (PARTITION BY arrived_at::DATE, topic) AS share
FROM screened
WHERE origin = 'messages'
GROUP BY 1, 2, 3
QUALIFY reject_reason IS NOT NULL
