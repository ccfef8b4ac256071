-- Payroll records without a people record of the same payload within 24 hours.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "value", "timestamp" AS ts FROM log_records),
m AS (
  SELECT DISTINCT s."partition", s."offset" FROM r s JOIN r p ON p."value" = s."value"
  WHERE s.topic = 'payroll' AND p.topic = 'people'
    AND p.ts >= s.ts - INTERVAL 24 HOUR AND p.ts <= s.ts + INTERVAL 24 HOUR
)
SELECT r."partition", r."offset", r.ts AS "timestamp"
FROM r LEFT JOIN m ON m."partition" = r."partition" AND m."offset" = r."offset"
WHERE r.topic = 'payroll' AND m."offset" IS NULL
