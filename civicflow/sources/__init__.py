"""Sources and sinks: Parquet tables, versioned snapshots, key state, CSV,
JSON documents and JDBC."""
