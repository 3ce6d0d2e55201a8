"""Joins against small dimension tables with a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline import config


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = config.BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when its size is checked.

    Above ``max_rows`` the join falls back to a regular shuffle join, which
    adaptive query execution may still turn into a broadcast at run time.
    """
    if row_count_at_most(small, max_rows):
        return big.join(F.broadcast(small), on=on, how=how)
    return big.join(small, on=on, how=how)
