"""Sources and sinks: Parquet tables, JDBC databases, the change topic and
keyed tables written by key."""
