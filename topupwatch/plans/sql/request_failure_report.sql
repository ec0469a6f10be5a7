SELECT
    province,
    count(*) FILTER (NOT success) AS fail_cnt,
    printf('%.1f', ((count(*) FILTER (NOT success))::FLOAT / (count(*))::FLOAT)::DOUBLE) AS fail_rate
FROM line_requests
GROUP BY province
