"""Lorelake: from semi-structured documents to a governed, searchable knowledge mart on Spark."""

__version__ = "0.1.0"
