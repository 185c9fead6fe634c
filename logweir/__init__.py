"""Logweir: collect, validate, store and analyse structured service logs on Apache Spark."""

__version__ = "0.1.0"
