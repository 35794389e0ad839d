"""Spark jobs that analyze charging supply against electric-vehicle demand."""

__version__ = "0.1.0"
