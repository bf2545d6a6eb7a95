"""Marketplace promotion collection and price-history analytics on Apache Spark."""

__version__ = "0.1.0"
