-- Missing offsets between the first and last offset that brokers held, as ranges by status.
WITH s AS (
  SELECT topic, "partition", log_start_offset, end_offset,
         min(log_start_offset) OVER (PARTITION BY topic, "partition") AS first,
         row_number() OVER (PARTITION BY topic, "partition" ORDER BY snapshot_at DESC) AS rn
  FROM partition_offsets
),
b AS (SELECT topic, "partition", first, log_start_offset AS start, end_offset AS stop FROM s WHERE rn = 1),
o AS (
  SELECT b.topic, b."partition", unnest(range(b.first, b.stop)) AS o, b.start FROM b
),
m AS (
  SELECT o.topic, o."partition", o.o, CASE WHEN o.o >= o.start THEN 'available' ELSE 'lost' END AS status
  FROM o LEFT JOIN (SELECT DISTINCT topic, "partition", "offset" FROM log_records) l
    ON l.topic = o.topic AND l."partition" = o."partition" AND l."offset" = o.o
  WHERE l."offset" IS NULL
),
g AS (
  SELECT *, o - row_number() OVER (PARTITION BY topic, "partition", status ORDER BY o) AS run FROM m
)
SELECT topic, "partition", min(o) AS from_offset, max(o) + 1 AS until_offset, count(*) AS offsets, status
FROM g GROUP BY topic, "partition", status, run
