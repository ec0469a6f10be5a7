WITH forwarded AS (
    SELECT requestid, max(fee) AS fee FROM accepted_records WHERE service = 'send' AND success GROUP BY 1
),
credited AS (SELECT requestid, max(fee) AS fee FROM record_notifications WHERE success GROUP BY 1),
silent AS (SELECT * FROM forwarded ANTI JOIN record_notifications USING (requestid)),
gifts AS (SELECT * FROM credited ANTI JOIN forwarded USING (requestid))
SELECT
    day,
    count(*) AS tries,
    count(silent.fee) AS unanswered,
    coalesce(sum(silent.fee), 0) AS unanswered_money,
    count(gifts.fee) AS unrequested,
    coalesce(sum(gifts.fee), 0) AS unrequested_money
FROM (SELECT DISTINCT day, requestid FROM accepted_records)
LEFT JOIN silent USING (requestid)
LEFT JOIN gifts USING (requestid)
GROUP BY day
