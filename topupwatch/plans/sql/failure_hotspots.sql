WITH patterns AS (
    SELECT
        grouping(n.province, n.channel, n.system)::INTEGER AS level,
        coalesce(n.province, '*') AS province,
        coalesce(n.channel, '*') AS channel,
        coalesce(n.system, '*') AS system,
        count(*) AS cnt,
        count(*) FILTER (NOT success) AS failures
    FROM located_notifications n
    GROUP BY CUBE (n.province, n.channel, n.system)
),
compared AS (SELECT *, max(cnt) OVER () AS all_cnt, max(failures) OVER () AS all_failures FROM patterns)
SELECT * EXCLUDE (all_cnt, all_failures), (failures / cnt) / (all_failures / all_cnt) AS lift
FROM compared
WHERE level < 7 AND failures >= 5 AND 200 * failures >= all_failures
    AND 2 * failures * all_cnt >= 3 * cnt * all_failures
