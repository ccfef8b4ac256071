-- Records more than 60 s behind the largest timestamp of a smaller offset in their partition.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records),
l AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead_time
  FROM r
)
SELECT topic, "partition", "offset", "timestamp", lead_time,
       epoch_us(lead_time) - epoch_us("timestamp") AS behind_us
FROM l
WHERE epoch_us(lead_time) - epoch_us("timestamp") > 60000000
