SELECT
    province,
    printf('%.1f', ((count(*) FILTER (success))::FLOAT / (count(*))::FLOAT)::DOUBLE) AS successRate,
    count(*) AS cnt
FROM message_notifications
WHERE province IS NOT NULL
GROUP BY province
ORDER BY cnt DESC, province
LIMIT 10
