"""Structured Streaming versions of the invocation log jobs.

Each job reads the log as a file stream with an explicit schema and handles
every micro-batch with ``foreachBatch``.  Output tables are written per batch
into a ``batch_id`` partition with dynamic partition overwrite, so a batch
replayed after a failure or restart replaces exactly its own output: with the
stream checkpoint this gives exactly-once tables.  Repeated deliveries are
dropped against the rows of earlier batches, and late rows are never
dropped: they update the window, hour, tenant or key they belong to.
"""
