"""Operators of the recharge analytics engine."""
