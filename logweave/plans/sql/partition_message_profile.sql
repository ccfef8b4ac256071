-- Per topic partition over distinct records: counts, nulls, invalid UTF-8, bytes, time span.
WITH r AS (SELECT DISTINCT * FROM log_records)
SELECT topic, "partition", count(*) AS records,
       count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
       count(*) FILTER (WHERE "value" IS NULL) AS null_values,
       count(*) FILTER (WHERE "value" IS NOT NULL AND try(decode("value")) IS NULL) AS invalid_utf8,
       coalesce(sum(octet_length("value")), 0) AS payload_bytes,
       min("timestamp") AS min_time, max("timestamp") AS max_time
FROM r
GROUP BY topic, "partition"
