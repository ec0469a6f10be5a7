SELECT
    day,
    channel,
    count(*) AS cnt,
    sum(fee) AS money,
    count(*) FILTER (price IS NULL) AS unpriced,
    count(*) FILTER (fee < price) AS discounted,
    coalesce(sum(price - fee) FILTER (fee < price), 0) AS discount,
    count(*) FILTER (fee > price) AS overcharged,
    coalesce(sum(fee - price) FILTER (fee > price), 0) AS excess
FROM record_notifications
WHERE success
GROUP BY day, channel
