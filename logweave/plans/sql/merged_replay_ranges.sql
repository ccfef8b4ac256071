-- Non-empty requested ranges merged per exact topic text and partition.
WITH live AS (SELECT topic, "partition", from_offset, until_offset FROM replay_requests
              WHERE from_offset < until_offset),
f AS (
  SELECT *, max(until_offset) OVER (PARTITION BY topic, "partition" ORDER BY from_offset, until_offset
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM live
),
g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR from_offset > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY topic, "partition" ORDER BY from_offset, until_offset
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM f
)
SELECT topic, "partition", min(from_offset) AS from_offset, max(until_offset) AS until_offset,
       count(*) AS requests
FROM g
GROUP BY topic, "partition", island
