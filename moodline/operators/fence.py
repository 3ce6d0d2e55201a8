"""Evaluate expensive per-row expressions exactly once.

Catalyst pushes a Filter below the Project that defines the columns it
tests, substituting their definitions. When those definitions are costly
-- parsing a JSON document, regex-cleaning a post -- and the same values are
also needed in the output, every row pays for them twice or more: once in
the pushed filter and again in the projection.

``evaluate_once`` packs the expressions into a one-element array of
structs, optionally filters that array with a predicate over the packed
values, and ``inline``-s it. Filters written later on the inlined columns
cannot move below the generator, so each expression runs once per row and
the predicate reuses the computed values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(
    df: DataFrame,
    passthrough: list[str],
    fields: dict[str, Column],
    where: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """``passthrough`` columns plus ``fields`` (name -> expression), each evaluated once per row.

    The fields are computed in one projection, where sub-expressions they
    share are computed once, and then passed through an ``inline`` that
    filters can not cross. ``where`` receives the packed struct and returns
    the keep condition over its fields.
    """
    computed = df.select(*passthrough, *[expr.alias(name) for name, expr in fields.items()])
    packed = F.array(F.struct(*[F.col(name) for name in fields]))
    if where is not None:
        packed = F.filter(packed, where)
    return computed.select(*passthrough, F.inline(packed))
