"""Structured Streaming jobs built from the pipeline's operators.

Each stream reads a folder of Parquet files, commits its progress to a
checkpoint, and hands every micro-batch to ``foreachBatch``, which writes the
batch's result to a location keyed by the batch id.  A batch that Spark replays
after a failure overwrites its own location, and a batch whose result is already
committed is skipped, so a restart never applies anything twice.
"""
