"""Running maximum in a global order, without a window over the whole table.

A window with no partition column runs in one task. Here the rows are split
by the second of their leading timestamp, which the data defines, so the
result does not depend on how Spark partitions or reuses a shuffle:

1. the maximum of every second is found by partial aggregation;
2. each second receives the maximum of all seconds before it, first within
   its day, then over the days (one row per day);
3. a window within each second combines that with the rows before each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def running_max_before(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows strictly before each row in ``order``.

    ``order`` starts with a non-null TIMESTAMP and is unique per row; the
    first row gets NULL.
    """
    rows = df.withColumn("__second", F.unix_seconds(order[0]))
    seconds = rows.groupBy("__second").agg(F.max(value).alias("__max")).withColumn(
        "__day", F.floor(F.col("__second") / SECONDS_PER_DAY)
    )

    def earlier(window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    days = seconds.groupBy("__day").agg(F.max("__max").alias("__day_max"))
    days = days.select("__day", F.max("__day_max").over(earlier(Window.orderBy("__day"))).alias("__days_before"))
    in_day = F.max("__max").over(earlier(Window.partitionBy("__day").orderBy("__second")))
    carried = seconds.withColumn("__in_day", in_day).join(days, "__day").select(
        "__second", F.greatest("__in_day", "__days_before").alias("__carry")
    )
    in_second = F.max(value).over(earlier(Window.partitionBy("__second").orderBy(*order)))
    joined = rows.join(carried, "__second").withColumn("__in_second", in_second)
    return joined.select(*df.columns, F.greatest("__in_second", "__carry").alias(out))
