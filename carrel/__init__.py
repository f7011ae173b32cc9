"""Carrel: lending, catalog and review analytics for libraries, on PySpark."""

__version__ = "0.1.0"
