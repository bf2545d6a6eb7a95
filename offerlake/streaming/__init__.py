"""Structured Streaming jobs that read from landing directories.

Runs may arrive days late and must still be processed, so none of these jobs uses a watermark. Unbounded
state is stored in tables instead. A micro-batch reads only the date partitions it affects and, with at most
a few hundred keys, only the Parquet pages that may contain them. Larger batches join against the stored keys.
"""
