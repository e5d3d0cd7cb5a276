"""Data I/O: declared schemas, input formats, sinks and incrementally maintained tables."""
