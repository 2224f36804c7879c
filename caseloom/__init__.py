"""Periodic drug-safety reports from adverse-event line listings, as Spark jobs."""

__version__ = "0.1.0"
