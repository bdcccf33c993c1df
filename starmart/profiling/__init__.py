"""Profile raw tables before any cleaning. Profilers take a mapping of table names to DataFrames."""
