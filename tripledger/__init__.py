"""Validate, store and analyse delivery trips on Apache Spark."""

__version__ = "0.1.0"
