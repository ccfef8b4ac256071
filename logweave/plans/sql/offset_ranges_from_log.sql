-- Per topic partition: smallest offset, largest offset + 1, distinct offsets.
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS records
FROM log_records
GROUP BY topic, "partition"
