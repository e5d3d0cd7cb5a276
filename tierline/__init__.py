"""Spark jobs for weekly credit-health scoring of software companies."""

__version__ = "0.1.0"
