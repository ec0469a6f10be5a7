SELECT
    province,
    printf('%.1f', ((count(*) FILTER (success))::FLOAT / (count(*))::FLOAT)::DOUBLE) AS successRate,
    count(*) AS cnt,
    count(*) FILTER (success) AS successes
FROM located_notifications
GROUP BY province
