"""Collect, store, audit and report on legislators' expense claims with Spark."""

__version__ = "0.1.0"
