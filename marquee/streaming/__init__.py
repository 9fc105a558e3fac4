"""Structured Streaming versions of the bronze loads and silver merges.

Every stream reads files with an explicit schema, keeps its progress in a
checkpoint folder, and runs with ``availableNow`` so it processes what has
landed and stops.  Writes are idempotent per micro-batch, so a batch that is
replayed after a stop leaves the tables as a single run would.
"""
