-- Distinct log records inside any requested half-open range.
SELECT DISTINCT l.*
FROM log_records l
WHERE EXISTS (SELECT 1 FROM replay_requests r
              WHERE r.topic = l.topic AND r."partition" = l."partition"
                AND l."offset" >= r.from_offset AND l."offset" < r.until_offset)
