"""Sources and sinks: dump files, JSON files, SQL databases, the Spark catalog and the versioned store."""
