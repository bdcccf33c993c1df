"""Incremental loads that update warehouse tables without rebuilding them or changing their surrogate keys."""
