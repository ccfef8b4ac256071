-- The newest record per topic partition and key, where it has a payload.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp" FROM log_records WHERE "key" IS NOT NULL
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "key" ORDER BY "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY topic, "partition", "key") - 1 AS superseded
  FROM r
)
SELECT topic, "partition", "key", "value", "offset", "timestamp", superseded FROM n WHERE rn = 1 AND "value" IS NOT NULL
