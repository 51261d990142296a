"""Incremental versions of the batch jobs, implemented as Structured Streaming queries over file sources.

Each query checkpoints under the lakehouse root and writes to an idempotent sink, so restarts cause no
data loss or duplicates. Late rows are never dropped. State that grows with data volume is persisted in
tables rather than in the state store.
"""
