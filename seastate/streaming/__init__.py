"""Structured Streaming jobs: files of the delivered store or of raw samples
arriving over time, kept as up-to-date tables.

Each job reads a folder with ``readStream`` and processes micro-batches with
``foreachBatch``. Progress lives in the stream's checkpoint; every batch
writes its results idempotently (partition overwrites keyed by what the
batch touched), so a batch replayed after a stop leaves the same tables.
"""
