"""Prediction-market and order-book analytics on Apache Spark."""

__version__ = "0.1.0"
