"""Structured Streaming jobs: pushes, live features, live metrics and validation.

Every job reads a file stream with a declared schema and applies each
micro-batch with ``foreachBatch``.  Writes are keyed by the batch id (a
version tag or a ``batch_id`` partition that a replay overwrites), so a batch
replayed after a restart from the checkpoint changes nothing.
"""
