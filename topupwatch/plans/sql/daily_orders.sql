SELECT day, count(*) AS rechargeCount FROM overview_notifications GROUP BY day
