"""A sales warehouse on Spark: extract from order systems, build a star schema, report on it and profile it."""
