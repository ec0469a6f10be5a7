SELECT
    province,
    (row_number() OVER (PARTITION BY province ORDER BY min(elapsed) DESC, requestid))::INTEGER AS position,
    requestid,
    min(elapsed) AS elapsed_ms,
    count(*) AS notifications
FROM located_notifications
GROUP BY province, requestid
QUALIFY position <= 20
