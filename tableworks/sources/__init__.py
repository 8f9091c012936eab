"""Sources and sinks: files, JDBC databases, in-memory rows and catalog tables."""
