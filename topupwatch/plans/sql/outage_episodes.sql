WITH bad AS (
    SELECT
        province,
        hour,
        date_trunc('hour', min(started))
            - to_hours(row_number() OVER (PARTITION BY province ORDER BY hour)) AS episode
    FROM located_notifications
    GROUP BY province, hour
    HAVING count(*) FILTER (NOT success) >= greatest(2, count(*) / 2)
),
members AS (
    SELECT *, count(*) FILTER (NOT success) OVER (PARTITION BY province, episode, bussinessrst) AS same_code
    FROM located_notifications JOIN bad USING (province, hour)
)
SELECT
    province,
    min(hour) AS first_hour,
    max(hour) AS last_hour,
    count(DISTINCT hour)::INTEGER AS hours,
    count(*) AS cnt,
    count(*) FILTER (NOT success) AS failures,
    first(bussinessrst ORDER BY same_code DESC, bussinessrst) AS top_code
FROM members
GROUP BY province, episode
