"""Structured Streaming jobs over the order record stream.

Every job checkpoints, so a restart resumes where the last committed
micro-batch ended.  Batch writes are keyed by the micro-batch id (dynamic
partition overwrite), so a micro-batch replayed after a failure replaces its
own earlier output instead of adding to it.
"""
