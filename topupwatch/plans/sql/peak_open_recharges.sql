WITH tries AS (
    SELECT province, requestid, day, start, started, min(notified) AS ended
    FROM located_notifications
    GROUP BY province, requestid, day, start, started
    HAVING min(notified) > started
),
levels AS (
    SELECT moment.province, moment.day, moment.start, count(*) AS waiting
    FROM (SELECT DISTINCT province, day, start, started FROM tries) moment
    JOIN tries ON tries.province = moment.province
        AND tries.started <= moment.started AND moment.started < tries.ended
    GROUP BY ALL
)
SELECT province, day, max(waiting) AS peak_open, first(start ORDER BY waiting DESC, start) AS peak_at
FROM levels
GROUP BY ALL
