SELECT
    day,
    province,
    count(*) AS requests,
    count(*) FILTER (NOT success) AS fail_cnt,
    count(*) FILTER (success) AS recharge_cnt,
    coalesce(sum(fee) FILTER (success), 0) AS money
FROM line_requests
GROUP BY day, province
