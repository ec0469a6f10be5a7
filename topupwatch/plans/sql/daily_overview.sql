SELECT
    day,
    count(*) AS rechargeCount,
    count(*) FILTER (success) AS successRechargeCount,
    coalesce(sum(fee) FILTER (success), 0) AS rechargeMoney,
    sum(elapsed_raw)::DECIMAL(38, 0) AS rechargeTime,
    sum(elapsed)::DECIMAL(38, 0) AS rechargeTimeMs
FROM overview_notifications
GROUP BY day
