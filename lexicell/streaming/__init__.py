"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint location, so a stopped query
restarts where it left off. Sinks are ``foreachBatch`` functions whose effect
depends only on the batch contents and the tables, never on how often a batch
is replayed, which makes the end-to-end result exactly-once.
"""
