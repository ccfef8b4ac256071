-- Each partition range rendered as 'topic partition from until'.
SELECT topic, "partition",
       topic || ' ' || "partition" || ' ' || min("offset") || ' ' || (max("offset") + 1) AS line
FROM log_records
GROUP BY topic, "partition"
