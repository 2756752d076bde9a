"""Predict which stocks are about to rise by 10% from daily price bars, using Apache Spark."""

__version__ = "0.1.0"
