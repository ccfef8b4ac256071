-- Runs of missing offsets between two records, with the times of these records.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM log_records),
n AS (
  SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev,
         lag(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts
  FROM r
)
SELECT topic, "partition", prev + 1 AS from_offset, "offset" AS until_offset, "offset" - prev - 1 AS missing,
       prev_ts AS before_time, ts AS after_time
FROM n WHERE "offset" - prev > 1
