"""Spark jobs that count words, product pairs and full docking stations."""

__version__ = "0.1.0"
