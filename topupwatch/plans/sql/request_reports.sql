SELECT
    'fail_RechargeReq' AS report,
    province,
    '' AS bucket,
    count(*) FILTER (NOT success) AS cnt,
    NULL::DOUBLE AS money,
    printf('%.1f', ((count(*) FILTER (NOT success))::FLOAT / (count(*))::FLOAT)::DOUBLE) AS fail_rate
FROM line_requests
GROUP BY province
UNION ALL
SELECT 'provinceReq_minute', province, minute, count(*), sum(fee), NULL
FROM line_requests WHERE success GROUP BY province, minute
UNION ALL
SELECT 'provinceReq_hour', province, hour, count(*), sum(fee), NULL
FROM line_requests WHERE success GROUP BY province, hour
