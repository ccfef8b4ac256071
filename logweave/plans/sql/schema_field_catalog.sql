-- Every registered schema flattened to one row per field.
WITH f AS (
  SELECT schema_id, subject, version,
         unnest(json_extract(schema_json, '$.fields[*]')) AS fld,
         unnest(range(1, CAST(json_array_length(schema_json, '$.fields') AS BIGINT) + 1)) AS position
  FROM record_schemas
)
SELECT schema_id, subject, version, CAST(position AS INTEGER) AS position,
       json_extract_string(fld, '$.name') AS field_name,
       CASE WHEN json_type(fld, '$.type') = 'ARRAY'
            THEN array_to_string(CAST(json_extract_string(fld, '$.type[*]') AS VARCHAR[]), '|')
            ELSE json_extract_string(fld, '$.type') END AS field_type,
       NOT coalesce(json_type(fld, '$.type') = 'ARRAY'
                    AND list_contains(CAST(json_extract_string(fld, '$.type[*]') AS VARCHAR[]), 'null'), false)
         AS required,
       json_exists(fld, '$.default') AS has_default
FROM f
