"""Readers for the registry database, registry text files, price API pages and stored tables."""
