-- Distinct records per topic and key bytes (null keys together), with partitions used.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM log_records)
SELECT topic, "key", count(*) AS records, count(DISTINCT "partition") AS partitions
FROM r
GROUP BY topic, "key"
