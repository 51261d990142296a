"""Data quality checks for raw sources, cross-layer consistency and stored history."""
