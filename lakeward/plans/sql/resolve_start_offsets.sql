WITH bounds AS (
    SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset,
        min(msg_offset) FILTER (appended_at >= TIMESTAMP '2024-05-09 12:00:00') AS timed_offset
    FROM change_feed
    GROUP BY topic, partition_id
), committed AS (
    SELECT topic, partition_id, next_offset
    FROM offset_commits
    WHERE group_id = 'lake_ingest'
    QUALIFY row_number() OVER (
        PARTITION BY topic, partition_id ORDER BY committed_at DESC, next_offset DESC) = 1
), starts AS (
    SELECT topic, partition_id,
        unnest(['earliest', 'latest', 'timestamp', 'offsets', 'committedoffsets']) AS start_mode,
        unnest([first_offset, end_offset, coalesce(timed_offset, end_offset), 1020,
            coalesce(next_offset, first_offset)]) AS start_offset
    FROM bounds LEFT JOIN committed USING (topic, partition_id)
)
SELECT topic, partition_id, start_mode, start_offset,
    count(*) FILTER (msg_offset >= start_offset) AS backlog
FROM starts JOIN change_feed USING (topic, partition_id)
GROUP BY topic, partition_id, start_mode, start_offset
