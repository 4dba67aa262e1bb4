"""Bloom filters as literals of an expression, tested without a join."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 10
HASHES = 3
#: A filter is part of every task, so it may hold this many keys (1.4 MB).
MAX_KEYS = 1_000_000


@dataclass(frozen=True)
class BloomFilter:
    """Lets all its keys through, and by chance about one other key in sixty.

    A byte holds seven bits, so that it is an ASCII character to Spark's
    ``ascii``. Filters with different seeds err on different keys.
    """

    held: bytes
    bits: int
    seed: int = 0

    @staticmethod
    def places(key: Column, bits: int, seed: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(seed * HASHES + k)), F.lit(bits)) for k in range(HASHES)]

    @classmethod
    def of(cls, keys: DataFrame, n: int, seed: int = 0) -> BloomFilter:
        """Filter of the ``n`` keys in the column ``key``."""
        bits = max(70, BITS_PER_KEY * n)
        places = keys.select(F.explode(F.array(*cls.places(F.col("key"), bits, seed))).alias("place"))
        rows = places.groupBy(F.floor(F.col("place") / 7).alias("at")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("place") % 7).cast("int"))).alias("byte"))
        held = bytearray(math.ceil(bits / 7))
        for row in rows.toLocalIterator():  # at most one row for each byte of the filter
            held[row["at"]] = row["byte"]
        return cls(bytes(held), bits, seed)

    def passes(self, key: Column) -> Column:
        """Whether the filter lets a key through."""
        out = F.lit(True)
        for place in self.places(key, self.bits, self.seed):
            byte = F.substring(F.lit(bytearray(self.held)), (F.floor(place / 7) + 1).cast("int"), F.lit(1))
            out = out & (F.getbit(F.ascii(byte.cast("string")).cast("long"), (place % 7).cast("int")) == 1)
        return out
