-- Each distinct record with its repeatable draws in 1..50, 1..100 and 1..40.
SELECT DISTINCT topic, "partition", "offset",
       cast(('0x' || substr(md5(concat_ws(':', '42', 'age', topic, cast("partition" as varchar), cast("offset" as varchar))), 1, 8))::bigint % 50 + 1 as int) AS draw_50,
       cast(('0x' || substr(md5(concat_ws(':', '42', 'version', topic, cast("partition" as varchar), cast("offset" as varchar))), 1, 8))::bigint % 100 + 1 as int) AS draw_100,
       cast(('0x' || substr(md5(concat_ws(':', '42', 'amount', topic, cast("partition" as varchar), cast("offset" as varchar))), 1, 8))::bigint % 40 + 1 as int) AS draw_40
FROM log_records
