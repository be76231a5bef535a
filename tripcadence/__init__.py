"""Warehouse loading, repurchase prediction and event targeting for bus-ticket sales, on Spark."""

__version__ = "0.1.0"
