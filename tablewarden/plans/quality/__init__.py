"""Jobs that detect and repair data quality issues that declared constraints cannot catch."""
