SELECT day, sum(elapsed_raw)::DECIMAL(38, 0) AS rechargeTime, sum(elapsed)::DECIMAL(38, 0) AS rechargeTimeMs
FROM overview_notifications
GROUP BY day
