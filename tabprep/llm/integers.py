"""Vectors as integers, for results that are the same on every machine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scaled components beyond this are set to it, so that sums over hundreds of squared components fit in 64 bits.
LIMIT = 1 << 26
# Stands for a missing id, so that it comes last.
NO_ID = (1 << 63) - 1


def is_finite(vector: Column) -> Column:
    """Whether a vector exists and has neither null nor non-finite components; an empty one hasn't."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Each component times ``scale`` in double precision, rounded down."""
    return F.transform(vector, lambda x: F.floor(
        F.least(F.greatest(x.cast("double") * scale, F.lit(-float(LIMIT))), F.lit(float(LIMIT)))))
