"""Customs and trade-compliance analytics on Apache Spark."""

__version__ = "0.1.0"
