-- Per subject, the latest version with its id, field count and required-field count.
WITH latest AS (
  SELECT * FROM record_schemas
  QUALIFY row_number() OVER (PARTITION BY subject ORDER BY version DESC) = 1
),
f AS (
  SELECT subject, unnest(json_extract(schema_json, '$.fields[*]')) AS fld FROM latest
)
SELECT l.subject, l.version, l.schema_id,
       CAST((SELECT count(*) FROM f WHERE f.subject = l.subject) AS INTEGER) AS fields,
       CAST((SELECT count(*) FROM f WHERE f.subject = l.subject
             AND NOT (json_type(fld, '$.type') = 'ARRAY'
                      AND list_contains(CAST(json_extract_string(fld, '$.type[*]') AS VARCHAR[]), 'null')))
            AS INTEGER) AS required_fields
FROM latest l
