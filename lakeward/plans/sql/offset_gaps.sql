SELECT topic, partition_id,
    lag(msg_offset) OVER by_offset + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER by_offset - 1 AS missing,
    lag(appended_at) OVER by_offset AS before_at,
    appended_at AS after_at
FROM change_feed
WINDOW by_offset AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing > 0
