-- Per topic partition: the latest broker snapshot against the archive's largest offset + 1.
WITH latest AS (
  SELECT * FROM partition_offsets
  QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY snapshot_at DESC) = 1
),
tops AS (SELECT topic, "partition", max("offset") + 1 AS archived_until FROM log_records GROUP BY topic, "partition")
SELECT l.topic, l."partition", l.snapshot_at, l.end_offset, t.archived_until,
       l.end_offset - coalesce(t.archived_until, l.log_start_offset) AS lag_offsets
FROM latest l LEFT JOIN tops t ON t.topic = l.topic AND t."partition" = l."partition"
