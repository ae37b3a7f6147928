"""Sources and sinks: Parquet tables, JDBC reads, SQL dump text, report writers."""
