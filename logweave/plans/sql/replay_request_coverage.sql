-- Per request: width and the distinct stored records inside its range.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records)
SELECT r.request_id, r.topic, r."partition",
       greatest(r.until_offset - r.from_offset, 0) AS width,
       count(o."offset") AS found, min(o."offset") AS first_offset, max(o."offset") AS last_offset
FROM replay_requests r
LEFT JOIN o ON o.topic = r.topic AND o."partition" = r."partition"
           AND o."offset" >= r.from_offset AND o."offset" < r.until_offset
GROUP BY r.request_id, r.topic, r."partition", r.from_offset, r.until_offset
