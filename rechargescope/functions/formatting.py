"""Text forms of measures as the counter store and the dashboards expect them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"
FEE_TYPE = "decimal(18,2)"

# Lower bounds of the province map's colour bands: 0, 1-999, 1000-4999, 5000-9999, 10000+.
DEFAULT_BAND_BOUNDS = (1, 1000, 5000, 10000)


def money_text(money: Column) -> Column:
    """Money as plain text with exactly two decimals, e.g. ``7500.50`` or ``-0.50``."""
    return money.cast(MONEY_TYPE).cast("string")


def integer_text(value: Column) -> Column:
    """A count or a millisecond total as plain integer text (leading minus if negative)."""
    return value.cast("long").cast("string")


def band_labels(bounds: Sequence[int]) -> list[str]:
    """Legend labels that follow the bounds: ``0``, ``1-999``, ..., ``10000+``."""
    labels = ["0" if bounds[0] == 1 else f"<{bounds[0]}"]
    for low, high in zip(bounds, bounds[1:]):
        labels.append(f"{low}-{high - 1}")
    labels.append(f"{bounds[-1]}+")
    return labels


def band_of(value: Column, bounds: Sequence[int] = DEFAULT_BAND_BOUNDS) -> Column:
    """Colour band of a map value: a ``when`` chain over ascending lower bounds."""
    bounds = list(bounds)
    if bounds != sorted(bounds) or len(set(bounds)) != len(bounds):
        raise ValueError("band bounds must be strictly ascending")
    labels = band_labels(bounds)
    expr = F.when(value < bounds[0], F.lit(labels[0]))
    for i in range(1, len(bounds)):
        expr = expr.when(value < bounds[i], F.lit(labels[i]))
    return expr.otherwise(F.lit(labels[-1]))
