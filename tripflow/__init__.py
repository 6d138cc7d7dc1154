"""Spark jobs that turn monthly taxi trip files into daily business metrics."""

__version__ = "0.1.0"
