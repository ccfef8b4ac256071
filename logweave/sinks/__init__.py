"""Output: schema-conformed Avro and Parquet files, text lines and the console."""
