-- Missing offsets, runs of missing offsets and the longest run per topic partition.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
s AS (
  SELECT topic, "partition", "offset",
         "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS step
  FROM o
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE step > 1) AS gaps,
       coalesce(max(step - 1) FILTER (WHERE step > 1), 0) AS largest_gap
FROM s
GROUP BY topic, "partition"
