"""Paid-media analytics and bid optimisation on Apache Spark."""

__version__ = "0.1.0"
