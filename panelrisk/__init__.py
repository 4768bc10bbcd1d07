"""Spark jobs for sepsis early warning on hourly intensive-care records."""

__version__ = "0.2.0"
