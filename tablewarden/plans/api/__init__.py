"""Jobs that export data for the JSON API and process the responses received by its clients."""
