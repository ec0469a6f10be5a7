SELECT
    file_name,
    CASE
        WHEN accepted THEN if(service = 'notify', 'notification', 'request')
        ELSE if(malformed, 'malformed', 'other')
    END AS status,
    if(accepted, day, '') AS day,
    if(file_name >= 'recharge-2024-03-04-node001', 2, 1) AS load_no,
    count(*) AS lines,
    coalesce(sum(fee) FILTER (accepted AND success), 0) AS money
FROM screened
WHERE origin = 'lines'
GROUP BY 1, 2, 3, 4
