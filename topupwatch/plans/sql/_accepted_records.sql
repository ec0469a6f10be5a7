WITH
provinces AS (
    SELECT split_part(line_text, chr(9), 1) AS code, arg_max(split_part(line_text, chr(9), 2), line_no) AS province
    FROM province_lines
    WHERE split_part(line_text, chr(9), 2) <> ''
    GROUP BY ALL
),
texts AS NOT MATERIALIZED (
    SELECT 'messages' AS origin, topic, partition_no, offset_no, arrived_at, payload AS body FROM recharge_messages
    UNION ALL BY NAME
    SELECT 'lines' AS origin, line_id, file_name, line_text AS body FROM recharge_lines
),
objects AS NOT MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc FROM texts
),
-- Records from all three sources, with the same text fields.
fields AS NOT MATERIALIZED (
    SELECT
        * EXCLUDE (body, doc),
        doc IS NULL AS malformed,
        doc ->> 'serviceName' AS servicename,
        doc ->> 'interFacRst' AS interfacrst,
        doc ->> 'bussinessRst' AS bussinessrst,
        doc ->> 'provinceCode' AS provincecode,
        doc ->> 'requestId' AS requestid,
        doc ->> 'receiveNotifyTime' AS receivenotifytime,
        doc ->> 'chargefee' AS chargefee,
        doc ->> 'orderId' AS orderid,
        doc ->> 'channelCode' AS channelcode,
        doc ->> 'clientIp' AS clientip,
        doc ->> 'sysId' AS sysid,
        doc ->> 'prodCnt' AS prodcnt,
        doc ->> 'shouldfee' AS shouldfee,
        doc ->> 'startReqTime' AS startreqtime,
        doc ->> 'endReqTime' AS endreqtime
    FROM objects
    UNION ALL BY NAME
    SELECT 'records' AS origin, * REPLACE (prodcnt::VARCHAR AS prodcnt) FROM recharge_records
),
-- Valid times and fees as values, and null for all others.
parsed AS NOT MATERIALIZED (
    SELECT
        *,
        CASE lower(servicename)
            WHEN 'rechargenotifyreq' THEN 'notify'
            WHEN 'sendrechargereq' THEN 'send'
        END AS service,
        list_transform(
            [left(requestid, 17), receivenotifytime, startreqtime, endreqtime],
            lambda t: CASE
                WHEN regexp_full_match(t, '[0-9]{17}') AND left(t, 4) <> '0000'
                    AND strftime(try_strptime(t, '%Y%m%d%H%M%S%g'), '%m%d%H%M%S%g') = t[5:]
                THEN try_strptime(t, '%Y%m%d%H%M%S%g')
            END
        ) AS times,
        list_transform(
            [chargefee, shouldfee],
            lambda f: CASE
                WHEN regexp_full_match(f, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(try_cast(trim(f) AS DOUBLE))
                THEN try_cast(trim(f) AS DOUBLE)
            END
        ) AS amounts
    FROM fields
),
screened AS NOT MATERIALIZED (
    SELECT
        parsed.*,
        province,
        bussinessrst = '0000' AS success,
        amounts[1] AS fee,
        amounts[2] AS price,
        times[1] AS started,
        times[2] AS notified,
        left(requestid, 8) AS day,
        left(requestid, 10) AS hour,
        left(requestid, 12) AS minute,
        left(requestid, 17) AS start,
        coalesce(channelcode, '') AS channel,
        coalesce(sysid, '') AS system,
        topic || '-' || partition_no AS topic_partition,
        epoch_ms(times[2]) - epoch_ms(times[1]) AS elapsed,
        CASE WHEN times[1] IS NOT NULL AND times[2] IS NOT NULL
            THEN try_cast(receivenotifytime AS BIGINT) - try_cast(left(requestid, 17) AS BIGINT)
        END AS elapsed_raw,
        coalesce(
            interfacrst = '0000' AND bussinessrst IS NOT NULL AND times[1] IS NOT NULL
            AND (service = 'send' OR service = 'notify' AND times[2] IS NOT NULL)
            AND (bussinessrst <> '0000' OR amounts[1] IS NOT NULL),
            false
        ) AS accepted,
        CASE
            WHEN malformed THEN 'malformed_json'
            WHEN servicename IS NULL OR service IS NOT NULL AND interfacrst IS NULL THEN 'missing_field'
            WHEN service IS NULL OR interfacrst <> '0000' THEN NULL
            WHEN bussinessrst IS NULL THEN 'missing_field'
            WHEN times[1] IS NULL THEN 'bad_request_id'
            WHEN service = 'notify' AND times[2] IS NULL THEN 'bad_notify_time'
            WHEN bussinessrst = '0000' AND amounts[1] IS NULL THEN 'bad_fee'
            WHEN province IS NULL THEN 'unknown_province'
        END AS reject_reason
    FROM parsed LEFT JOIN provinces ON provincecode = code
),
accepted_records AS (SELECT * FROM screened WHERE origin = 'records' AND accepted),
accepted_messages AS (SELECT * FROM screened WHERE origin = 'messages' AND accepted),
record_notifications AS (SELECT * FROM accepted_records WHERE service = 'notify'),
located_notifications AS (SELECT * FROM record_notifications WHERE province IS NOT NULL),
overview_notifications AS (SELECT * FROM record_notifications WHERE servicename = 'reChargeNotifyReq'),
message_notifications AS (SELECT * FROM accepted_messages WHERE service = 'notify'),
line_requests AS (
    SELECT * FROM screened WHERE origin = 'lines' AND accepted AND service = 'send' AND province IS NOT NULL
),
stored_offsets AS (
    SELECT consumer_group, topic_partition, arg_max(until_offset, commit_id) AS until_offset
    FROM offset_commits
    GROUP BY ALL
)
