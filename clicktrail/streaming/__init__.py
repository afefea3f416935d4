"""Structured Streaming jobs that keep the reporting tables current as logs arrive.

Log files arriving in a folder are read as streams.  No watermark is used: late rows and
re-deliveries must all count.  Aggregate tables are maintained with ``foreachBatch``
calling the idempotent merges of ``clicktrail.incremental`` with the micro-batch id, so a
restart from the checkpoint re-runs at most the last batch and converges to one
application of it.
"""
