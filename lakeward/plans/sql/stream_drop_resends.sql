SELECT topic, partition_id, msg_offset, appended_at, msg_key
FROM change_feed
WINDOW copies AS (PARTITION BY topic, payload ORDER BY appended_at, partition_id, msg_offset)
QUALIFY payload IS NULL
    OR coalesce(appended_at > lag(appended_at) OVER copies + INTERVAL 30 SECOND, true)
