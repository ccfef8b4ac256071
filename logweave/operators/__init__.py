"""DataFrame -> DataFrame building blocks. Each works on batch input, and
on streaming input wherever Spark supports the underlying operation."""
