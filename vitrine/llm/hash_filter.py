"""A set of 64-bit hashes in a fixed 2 MB, to be asked inside tasks.

However many values go in, the filter keeps its size, so it can be sent to
every executor. It never misses a value that is in the set; it may let
others pass, so a join on the full hashes has to follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 24
_PAGE = 4096


class HashFilter:
    """Membership of hashes, held as one bit per residue modulo 2**24."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    @classmethod
    def of(cls, values: DataFrame) -> HashFilter:
        """From a one-column DataFrame of longs. At most 512 rows of 4 KB reach the driver."""
        slot = F.pmod(F.col(values.columns[0]), F.lit(_BITS)) + 1
        pages = (
            values.where(F.col(values.columns[0]).isNotNull())
            .groupBy(F.bitmap_bucket_number(slot).alias("page"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        )
        bits = np.zeros(_BITS // 8, np.uint8)
        for page, held in pages.collect():
            bits[(page - 1) * _PAGE : page * _PAGE] = np.frombuffer(held, np.uint8)
        return cls(bits)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes.view(np.uint64) & np.uint64(_BITS - 1)
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
