"""Footfall: PySpark jobs for collecting, storing and analysing behavioural events."""

__version__ = "0.2.0"
