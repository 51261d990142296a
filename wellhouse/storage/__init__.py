"""Storage layer: date-partitioned lake tables and published warehouse tables."""
