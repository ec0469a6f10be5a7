SELECT
    r.day,
    r.province,
    count(DISTINCT r.requestid) AS requested,
    count(DISTINCT r.requestid) FILTER (r.success) AS forwarded,
    count(DISTINCT n.requestid) FILTER (r.success) AS answered,
    count(DISTINCT n.requestid) FILTER (r.success AND n.success) AS succeeded
FROM accepted_records r
LEFT JOIN (SELECT DISTINCT requestid, success FROM record_notifications) n ON n.requestid = r.requestid
WHERE r.service = 'send' AND r.province IS NOT NULL
GROUP BY ALL
