"""Table, file, JDBC, change-log and archive sources and sinks."""
