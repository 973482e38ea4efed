"""Structured Streaming versions of the feed, scoring and masking jobs.

Each job reads a landing folder of Parquet files with a declared schema,
keeps its progress (and any state) in a checkpoint, and writes to a sink that
survives restarts: the file sink's own log makes appends exactly-once, and
``foreachBatch`` sinks write rows whose replays collapse when the table is read.
"""
