"""Jobs that validate, review and publish staged loads."""
