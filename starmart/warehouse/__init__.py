"""Sales star schema: three dimensions and one fact table, built from the extracts of multiple order systems."""
