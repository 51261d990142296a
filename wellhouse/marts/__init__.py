"""Reports on the gold tables: the market view, well distributions, ownership and price analytics."""
