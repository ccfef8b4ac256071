-- Name-topic records with a null, invalid UTF-8 or empty payload.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "value" FROM log_records
           WHERE topic IN ('people', 'payroll'))
SELECT topic, "partition", "offset",
       CASE WHEN "value" IS NULL THEN 'null'
            WHEN try(decode("value")) IS NULL THEN 'invalid_utf8'
            ELSE 'empty' END AS reason,
       CAST(octet_length("value") AS BIGINT) AS bytes
FROM r
WHERE "value" IS NULL OR try(decode("value")) IS NULL OR octet_length("value") = 0
