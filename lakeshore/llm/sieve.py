"""A set of 64-bit keys as bits of fixed size, given to all tasks to sort out most keys that are not in a large table.

Every key of the table passes, and by chance a few others do. A sieve therefore
saves work, never changes a result, and does not grow with the table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.storage import short_lived_shuffles

# A sieve holds 2 ** SIEVE_BITS bits.
SIEVE_BITS = 27


def sieve_of(keys: DataFrame) -> np.ndarray:
    """The sieve of all rows (key). Only its bits are sent to the driver."""
    slot = F.col("key").bitwiseAND((1 << SIEVE_BITS) - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    with short_lived_shuffles(keys.sparkSession):
        found = keys.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << SIEVE_BITS - 6, dtype=np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return bits


def passes(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be one of the table's."""
    slot = keys & np.uint64((1 << SIEVE_BITS) - 1)
    return (sieve[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
