SELECT
    coalesce(provincecode, '') AS code,
    count(*) FILTER (service = 'send') AS requests,
    count(*) FILTER (service = 'notify') AS notifications,
    coalesce(sum(fee) FILTER (service = 'notify' AND success), 0) AS money,
    min(day) AS first_day,
    max(day) AS last_day
FROM accepted_records
WHERE province IS NULL
GROUP BY 1
