"""Structured Streaming jobs: the recurring loads run as streams over arriving files.

Every job reads a folder of Parquet files with a declared schema, keeps its progress
in a checkpoint folder, and writes with an idempotent sink (the file sink's commit
log, or ``foreachBatch`` writing one partition per micro-batch id), so a restart
after a stop neither loses nor repeats output and a replayed micro-batch adds
nothing. ``trigger(availableNow=True)`` processes what has arrived and stops, the
streaming form of a daily run.
"""
