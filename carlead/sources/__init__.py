"""Table sources and sinks: Parquet, CSV, JDBC, catalogue tables and the prediction store."""
