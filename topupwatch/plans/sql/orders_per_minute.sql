SELECT day, minute[9:] AS minute, count(*) AS cnt FROM overview_notifications GROUP BY 1, 2
