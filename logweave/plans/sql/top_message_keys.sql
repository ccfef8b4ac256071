-- Ten most frequent non-null keys per topic, ties by key bytes, with their share of the topic.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM log_records),
k AS (SELECT topic, "key", count(*) AS records FROM r WHERE "key" IS NOT NULL GROUP BY topic, "key"),
t AS (SELECT topic, count(*) AS n FROM r GROUP BY topic),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, "key") AS rnk FROM k)
SELECT ranked.topic, CAST(rnk AS INTEGER) AS "rank", "key", records, records / n AS share
FROM ranked JOIN t USING (topic)
WHERE rnk <= 10
