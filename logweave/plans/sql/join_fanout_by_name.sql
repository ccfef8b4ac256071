-- Per name on both topics: records per side and their product.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "value", "timestamp" FROM log_records
           WHERE topic IN ('people', 'payroll')),
p AS (SELECT "partition", "offset", CAST(('0x' || substr(md5(concat_ws(':', '42', 'age', topic, CAST("partition" AS VARCHAR), CAST("offset" AS VARCHAR))), 1, 8))::BIGINT % 50 + 1 AS INTEGER) AS age, 'id' AS id,
             try(decode("value")) AS "namePerson", "value" AS raw,
             CAST(('0x' || substr(md5(concat_ws(':', '42', 'version', topic, CAST("partition" AS VARCHAR), CAST("offset" AS VARCHAR))), 1, 8))::BIGINT % 100 + 1 AS INTEGER) AS "versionNumber", "timestamp" AS ts
      FROM r WHERE topic = 'people'),
s AS (SELECT "partition", "offset", CAST(('0x' || substr(md5(concat_ws(':', '42', 'amount', topic, CAST("partition" AS VARCHAR), CAST("offset" AS VARCHAR))), 1, 8))::BIGINT % 40 + 1 AS INTEGER) AS amount,
             try(decode("value")) AS name, "value" AS raw, "timestamp" AS ts
      FROM r WHERE topic = 'payroll'),
pc AS (SELECT raw, count(*) AS person_records FROM p WHERE raw IS NOT NULL GROUP BY raw),
sc AS (SELECT raw, count(*) AS salary_records FROM s WHERE raw IS NOT NULL GROUP BY raw)
SELECT try(decode(pc.raw)) AS name, person_records, salary_records, person_records * salary_records AS pairs
FROM pc JOIN sc USING (raw)
