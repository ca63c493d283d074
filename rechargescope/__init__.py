"""Recharge analytics on Spark: batch and streaming reports over mobile top-up notifications."""

__version__ = "0.1.0"
