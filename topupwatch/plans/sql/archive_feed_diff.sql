WITH filed AS (SELECT line_text AS log_text, count(*) AS n FROM recharge_lines GROUP BY 1),
streamed AS (
    SELECT payload AS log_text, count(DISTINCT (topic, partition_no, offset_no)) AS n
    FROM recharge_messages
    GROUP BY 1
)
SELECT
    log_text,
    coalesce(filed.n, 0) AS in_files,
    coalesce(streamed.n, 0) AS in_stream,
    CASE
        WHEN streamed.n IS NULL THEN 'not_streamed'
        WHEN filed.n IS NULL THEN 'not_archived'
        ELSE 'count_differs'
    END AS verdict
FROM filed FULL JOIN streamed USING (log_text)
WHERE log_text <> '' AND filed.n IS DISTINCT FROM streamed.n
