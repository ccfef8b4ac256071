-- Each salary record with the latest person record of its payload at or before its time.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "value", "timestamp" AS ts FROM log_records),
j AS (
  SELECT s."value", s."partition" AS sp, s."offset" AS so, s.ts AS st, p."partition" AS pp, p."offset" AS po, p.ts AS pt,
         row_number() OVER (PARTITION BY s."partition", s."offset" ORDER BY p.ts DESC NULLS LAST, p."partition" DESC, p."offset" DESC) AS rn
  FROM (SELECT * FROM r WHERE topic = 'payroll') s
  LEFT JOIN (SELECT * FROM r WHERE topic = 'people') p ON p."value" = s."value" AND p.ts <= s.ts
)
SELECT sp AS salary_partition, so AS salary_offset, st AS salary_time,
       pp AS person_partition, po AS person_offset, pt AS person_time
FROM j WHERE rn = 1
