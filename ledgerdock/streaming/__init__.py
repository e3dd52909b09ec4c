"""Structured Streaming jobs that incrementally update tables.

Events can arrive arbitrarily late, so no watermark could safely evict them from a state store.
These jobs keep their state in partitioned tables instead. Shuffle and write volumes stay close to
the micro-batch size: existing rows are scanned without a shuffle, and changes are appended, then
compacted only once they reach a fixed fraction of the rows that would have to be rewritten.

After a restart Spark replays the last micro-batch with the same batch ID, so every job is
designed to be idempotent.
"""
