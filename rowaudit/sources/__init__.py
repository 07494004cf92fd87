"""Table schemas, readers and writers: Parquet, CSV and JDBC."""
