SELECT hour, province, count(*) AS cnt FROM located_notifications WHERE NOT success GROUP BY ALL
