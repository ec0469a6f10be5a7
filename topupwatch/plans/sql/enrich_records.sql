SELECT
    record_id,
    service,
    province,
    day,
    hour,
    minute,
    minute[9:] AS minute_of_day,
    success::INTEGER AS success,
    (NOT success)::INTEGER AS failure,
    fee,
    CASE WHEN service = 'notify' THEN elapsed_raw END AS elapsed_raw,
    CASE WHEN service = 'notify' THEN elapsed END AS elapsed_ms
FROM accepted_records
