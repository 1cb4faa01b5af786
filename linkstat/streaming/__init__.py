"""Structured Streaming jobs.

Both jobs run each micro-batch through ``foreachBatch`` and keep their
state as one snapshot table per batch id in a state folder on shared
storage.  Batch ``b`` reads the snapshot of batch ``b - 1`` and writes its
own with overwrite, so a batch that is re-run after a failure (Spark
re-runs the last uncommitted batch on restart from the checkpoint)
replaces its own output instead of appending twice.
"""
