"""Streaming of the recharge analytics engine."""
