"""Batch jobs that land, refine, stage, merge, archive and maintain data."""
