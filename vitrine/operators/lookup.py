"""Left lookups of parent rows whose references may be NULL.

A NULL reference never matches, but a shuffled join still hashes every NULL
key to the same partition; with a third of the rows unset, one task would
receive them all. Rows are therefore joined by the reference and a number: the
reference's hash, or for a NULL one the hash of a deterministic column of the
row. Equal references have equal hashes, so matches are exactly those of
``ref == key``, while the NULL rows spread evenly and recompute identically
after a lost task. The number comes first, as numbers sort faster than texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, ref: str, parent: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``df`` left-joined to ``parent`` on ``df[ref] == parent[key]``, keeping parent columns.

    ``parent`` must hold each key at most once; its other columns come out
    NULL for unmatched rows. ``key`` itself is not kept.
    """
    number, parent_number = f"__lookup_{ref}", f"__lookup_key_{ref}"
    keyed = df.withColumn(number, F.when(F.col(ref).isNull(), F.hash(spread_by)).otherwise(F.hash(ref)))
    right = parent.withColumn(parent_number, F.hash(key))
    matches = (F.col(number) == F.col(parent_number)) & (F.col(ref) == F.col(key))
    return keyed.join(right, matches, "left").drop(number, parent_number, key)
