"""End-to-end jobs. Each is a function of (spark, tables_dir): it reads the
tables stored as `<tables_dir>/<name>.parquet` and returns a DataFrame.
Jobs that write output put it in a fresh folder under the shared work
root (see `logweave.workspace`)."""
