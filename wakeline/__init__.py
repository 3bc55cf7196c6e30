"""Wakeline: a PySpark lakehouse and analytics library for ship position (AIS) reports."""

__version__ = "0.1.0"
