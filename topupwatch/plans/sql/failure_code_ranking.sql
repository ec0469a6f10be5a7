SELECT
    province,
    bussinessrst AS code,
    (row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, bussinessrst))::INTEGER AS position,
    count(*) AS cnt,
    count(*) / sum(count(*)) OVER (PARTITION BY province) AS share
FROM located_notifications
WHERE NOT success
GROUP BY province, bussinessrst
QUALIFY position <= 5
