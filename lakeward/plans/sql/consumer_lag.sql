WITH committed AS (
    SELECT group_id, topic, partition_id, next_offset AS committed_offset
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, partition_id ORDER BY committed_at DESC, next_offset DESC) = 1
), followed AS (
    SELECT *, coalesce(msg_offset >= committed_offset, true) AS waiting
    FROM (SELECT DISTINCT group_id, topic FROM offset_commits)
    JOIN change_feed USING (topic)
    LEFT JOIN committed USING (group_id, topic, partition_id)
)
SELECT group_id, topic, partition_id, committed_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (waiting) AS messages_behind,
    min(appended_at) FILTER (waiting) AS oldest_waiting
FROM followed
GROUP BY group_id, topic, partition_id, committed_offset
