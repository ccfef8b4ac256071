-- Person records (topic people) whose name, a required field of person_out v1, is null.
-- id, age and version_number are always filled by record mapping.
SELECT DISTINCT "partition", "offset", 'nameperson' AS field
FROM log_records
WHERE topic = 'people' AND "value" IS NULL
