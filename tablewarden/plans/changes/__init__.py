"""Jobs that apply change logs, replay them as transactions, and query table history."""
