"""Category prices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_of(category: Column | str, prices: Mapping[str, int], default: int = 0) -> Column:
    """Price of each row's category from a small dictionary; unknown or NULL pays ``default``.

    The dictionary is inlined as a CASE expression, so the lookup stays inside
    whole-stage code generation and needs no join.
    """
    category = F.col(category) if isinstance(category, str) else category
    expr = None
    for name, price in prices.items():
        expr = (F.when if expr is None else expr.when)(category == F.lit(name), F.lit(price))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
