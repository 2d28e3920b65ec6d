"""Readers and writers: Parquet directories, CSV deliveries, versioned tables, metastore, JDBC and JSON."""
