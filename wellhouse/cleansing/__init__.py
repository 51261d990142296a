"""Cleansing and type conversion rules for raw registry rows and price records."""
