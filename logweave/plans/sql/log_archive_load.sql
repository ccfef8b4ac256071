-- One row per log position.
SELECT DISTINCT * FROM log_records
