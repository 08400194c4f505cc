"""Column expressions that run inside the JVM and never trigger a shuffle."""
