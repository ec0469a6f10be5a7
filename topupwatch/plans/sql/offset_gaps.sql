SELECT
    topic,
    partition_no,
    lag(offset_no) OVER in_order + 1 AS gap_start,
    offset_no - 1 AS gap_end,
    offset_no - lag(offset_no) OVER in_order - 1 AS missing,
    lag(arrived_at) OVER in_order AS before_at,
    arrived_at AS after_at
FROM recharge_messages
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY missing > 0
