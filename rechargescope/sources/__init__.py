"""Sources of the recharge analytics engine."""
