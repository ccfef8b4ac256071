-- Per topic: number of partition ranges and distinct records in them.
SELECT topic, count(DISTINCT "partition") AS ranges,
       count(DISTINCT ("partition", "offset")) AS records
FROM log_records
GROUP BY topic
