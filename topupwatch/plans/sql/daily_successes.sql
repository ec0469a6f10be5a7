SELECT day, count(*) FILTER (success) AS successRechargeCount FROM overview_notifications GROUP BY day
