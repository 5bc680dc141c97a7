SELECT *
FROM change_feed
QUALIFY msg_offset >= min(msg_offset) FILTER (appended_at >= TIMESTAMP '2024-05-09 12:00:00')
    OVER (PARTITION BY topic, partition_id)
