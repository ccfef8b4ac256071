-- Each broker snapshot against the distinct archived offsets of its topic partition.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records)
SELECT p.topic, p."partition", p.snapshot_at,
       p.end_offset - p.log_start_offset AS held,
       count(o."offset") FILTER (WHERE o."offset" >= p.log_start_offset AND o."offset" < p.end_offset) AS archived,
       p.end_offset - p.log_start_offset
         - count(o."offset") FILTER (WHERE o."offset" >= p.log_start_offset AND o."offset" < p.end_offset) AS not_archived,
       count(o."offset") FILTER (WHERE o."offset" >= p.end_offset) AS past_end
FROM partition_offsets p
LEFT JOIN o ON o.topic = p.topic AND o."partition" = p."partition"
GROUP BY p.topic, p."partition", p.snapshot_at, p.log_start_offset, p.end_offset
