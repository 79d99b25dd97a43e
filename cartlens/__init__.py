"""Marketplace behaviour analytics on PySpark: rankings, audiences and repeat-buyer prediction."""

__version__ = "0.2.0"
