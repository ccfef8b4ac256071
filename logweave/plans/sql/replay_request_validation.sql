-- First reason a replay request would re-read nothing, or ok.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records)
SELECT r.request_id,
       CASE WHEN r.from_offset > r.until_offset THEN 'inverted'
            WHEN r.from_offset = r.until_offset THEN 'empty'
            WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.topic = r.topic) THEN 'unknown_topic'
            WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.topic = r.topic AND o."partition" = r."partition")
              THEN 'unknown_partition'
            WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.topic = r.topic AND o."partition" = r."partition"
                             AND o."offset" >= r.from_offset AND o."offset" < r.until_offset)
              THEN 'outside_log'
            ELSE 'ok' END AS status
FROM replay_requests r
