"""Structured Streaming jobs that incrementally update tables as files land in a data directory.

Late data is never dropped, so there are no watermarks. Instead, unbounded state is stored in
partitioned Parquet alongside the output, and each micro-batch reads only the partitions that it
affects. Every step of a batch is idempotent, so a stream restarted with the same
``output_dir`` resumes without losing or double-counting rows.
"""
