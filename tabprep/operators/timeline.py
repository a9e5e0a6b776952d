"""Aggregates over everything earlier, or later, than each row of a timeline.

A window over a whole timeline would put a key with a large share of the rows into one
task. So each day is aggregated first. Totals up to a day come from a window over one
row per key and day, and totals within the day from a window over that day's rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
# Aggregates whose partial results can be put together, and how.
_TOGETHER = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), "min": F.least, "max": F.greatest}


def over_other_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], aggregates: dict[str, tuple[str, Column]],
                    later: bool = False) -> DataFrame:
    """Add aggregates over all rows of the same keys that come before (``later``: after) each row.

    ``order`` starts with a timestamp, and no two rows of a key agree in all of it.
    ``aggregates`` gives for each new column ``sum``, ``min`` or ``max`` and what to
    aggregate. Nulls are skipped; without any other row a sum is 0, the others are null.
    Keys must not be null.
    """
    # Later rows are those before it in descending order. A frame that reaches to the end would be summed anew for every row.
    frame = (Window.unboundedPreceding, -1)

    def ordered(*columns: str) -> list[Column]:
        return [F.col(c).desc() if later else F.col(c).asc() for c in columns]

    call = {name: getattr(F, kind) for name, (kind, _) in aggregates.items()}
    rows = df.withColumn("_day", F.floor(F.unix_seconds(order[0]) / DAY_SECONDS))
    days = rows.groupBy(*keys, "_day").agg(*[call[name](c).alias(name) for name, (_, c) in aggregates.items()])
    across = Window.partitionBy(*keys).orderBy(*ordered("_day")).rowsBetween(*frame)
    other_days = days.select(*keys, "_day", *[call[name](name).over(across).alias(f"_{name}") for name in aggregates])
    within = Window.partitionBy(*keys, "_day").orderBy(*ordered(*order)).rowsBetween(*frame)
    return rows.join(other_days, [*keys, "_day"]).select(*df.columns, *[
        _TOGETHER[kind](F.col(f"_{name}"), call[name](c).over(within)).alias(name) for name, (kind, c) in aggregates.items()])
