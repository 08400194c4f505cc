"""Jobs that inspect, load and write database dumps."""
