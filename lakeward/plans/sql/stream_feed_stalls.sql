WITH stalls AS (
    SELECT topic, partition_id, appended_at AS resumed_at,
        lag(appended_at) OVER (PARTITION BY topic, partition_id ORDER BY appended_at) AS silent_from
    FROM change_feed
    QUALIFY resumed_at > silent_from + INTERVAL 600 SECOND
)
SELECT topic, partition_id, silent_from, resumed_at,
    (epoch_us(resumed_at) - epoch_us(silent_from)) // 1000000 AS silent_seconds, count(*) AS burst
FROM stalls JOIN change_feed USING (topic, partition_id)
WHERE appended_at >= resumed_at AND appended_at < resumed_at + INTERVAL 60 SECOND
GROUP BY topic, partition_id, silent_from, resumed_at
