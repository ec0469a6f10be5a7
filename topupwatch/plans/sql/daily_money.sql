SELECT day, coalesce(sum(fee) FILTER (success), 0) AS rechargeMoney FROM overview_notifications GROUP BY day
