WITH committed AS (
    SELECT topic, partition_id, next_offset
    FROM offset_commits
    WHERE group_id = 'lake_ingest'
    QUALIFY row_number() OVER (
        PARTITION BY topic, partition_id ORDER BY committed_at DESC, next_offset DESC) = 1
)
SELECT topic, partition_id, msg_offset, appended_at, msg_key, payload
FROM change_feed LEFT JOIN committed USING (topic, partition_id)
WHERE topic IN ('cust_info', 'cust_contacts', 'cust_devices')
    AND coalesce(msg_offset >= next_offset, true)
