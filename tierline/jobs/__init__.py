"""End-to-end jobs that read inputs, write outputs and return the primary output.

Each job writes to fixed paths under its ``output_dir`` and leaves other contents untouched. If no
``output_dir`` is given, it uses a new directory under ``spark.checkpoint.dir``.
"""
