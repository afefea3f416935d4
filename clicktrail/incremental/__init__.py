"""Merging new batches of log rows into existing summary tables.

Every merge recomputes only the keys the batch touches and rewrites only the hash-bucket
partitions holding them (Spark's dynamic partition overwrite), so the cost follows the
batch, not the table.  Each batch has an id; merges record the ids they applied and carry
them on stored rows, so running the same batch again (after a stop or a failure) leaves
the table as one successful run would.
"""
