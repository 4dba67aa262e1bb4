"""Structured Streaming versions of the incremental loads.

Sources are folders of Parquet files read with their declared schema. Each
job keeps a checkpoint, so a stopped job resumes where it left off. Jobs
that need more than Spark's built-in sinks use ``foreachBatch`` and write
each micro-batch's output under its batch id with overwrite, so a batch
replayed after a failure replaces its own output instead of adding to it.
"""
from coverhouse.streaming.customers import drain_customer_stream

__all__ = [
           "drain_customer_stream"]
