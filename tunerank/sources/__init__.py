"""Read input tables and JSON files, and persist results."""
