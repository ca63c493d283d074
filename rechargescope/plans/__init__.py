"""Plans of the recharge analytics engine."""
