SELECT topic, partition_no, max(offset_no) + 1 AS until_offset FROM recharge_messages GROUP BY ALL
