WITH ranked AS (
    SELECT
        day,
        started::DATE AS date,
        province,
        (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, province))::INTEGER AS position,
        count(*) AS cnt,
        printf('%.1f', ((count(*) FILTER (success))::FLOAT / (count(*))::FLOAT)::DOUBLE) AS successRate
    FROM located_notifications
    GROUP BY 1, 2, 3
)
SELECT today.* EXCLUDE (date), yesterday.position AS previous_position
FROM ranked today
LEFT JOIN ranked yesterday ON yesterday.province = today.province AND yesterday.date = today.date - 1
WHERE today.position <= 10
