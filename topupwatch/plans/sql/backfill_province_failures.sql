WITH fresh AS (SELECT hour, province, count(*) AS cnt FROM located_notifications WHERE NOT success GROUP BY ALL)
SELECT
    coalesce(f.hour, s.hour_key) AS hour,
    coalesce(f.province, s.province) AS province,
    coalesce(f.cnt, s.cnt) AS cnt,
    CASE WHEN f.hour IS NULL THEN 'kept' WHEN s.hour_key IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM fresh f FULL JOIN stored_failprovince s ON s.hour_key = f.hour AND s.province = f.province
