"""Jobs that export the published tables to the Spark catalog, a SQL database or smaller extracts."""
