WITH entries AS (
    SELECT arrived_at::DATE AS date, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS kind
    FROM objects
    WHERE origin = 'messages'
)
SELECT
    field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
        ELSE 'number'
    END AS json_type,
    count(*) AS messages,
    min(date) AS first_date,
    max(date) AS last_date
FROM entries
GROUP BY ALL
