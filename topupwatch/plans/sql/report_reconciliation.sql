SELECT
    day,
    count(*) FILTER (servicename = 'reChargeNotifyReq') AS overview_cnt,
    count(*) FILTER (servicename <> 'reChargeNotifyReq') AS other_case_cnt,
    count(province) AS province_cnt,
    count(*) FILTER (province IS NULL) AS unknown_cnt,
    coalesce(sum(fee) FILTER (success), 0) AS hourly_money,
    coalesce(sum(fee) FILTER (success AND servicename = 'reChargeNotifyReq'), 0) AS overview_money,
    coalesce(sum(fee) FILTER (success AND province IS NOT NULL), 0) AS province_money
FROM record_notifications
GROUP BY day
