"""Key-based CRUD jobs for the published tables: list, count, find, save and delete."""
