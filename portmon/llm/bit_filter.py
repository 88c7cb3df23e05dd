"""A broadcast filter of fixed size, for joins whose smaller side has no size bound.

The keys of one side set bits in a table that is as large for ten keys as for a
billion; rows of the other side whose bit is not set cannot match and stay out of
the shuffle. Rows that pass by chance drop out in the join that follows, so a
crowded table costs time but never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24


def bit_table(keys: DataFrame, bits: int = BITS) -> np.ndarray:
    """Bit table of the 64-bit hashes in the only column of ``keys``; their highest bits name the cells."""
    cell = F.shiftrightunsigned(keys.columns[0], 64 - bits)
    filled = (keys.select(cell.alias("cell")).groupBy(F.shiftright("cell", 6).alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, int(cell & 63))")).alias("set")).toPandas())
    table = np.zeros(1 << (bits - 6), dtype=np.uint64)
    table[filled["word"].to_numpy(dtype=np.int64)] = filled["set"].to_numpy(dtype=np.int64).view(np.uint64)
    return table


def may_have(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    bits = len(table).bit_length() + 5
    cells = keys >> np.uint64(64 - bits)
    return (table[cells >> np.uint64(6)] >> (cells & np.uint64(63))) & np.uint64(1) == 1


def possible_matches(keys: DataFrame, bits: int = BITS) -> Callable[[Column], Column]:
    """A condition for columns of 64-bit hashes: false where no row of ``keys`` can be equal."""
    shared = keys.sparkSession.sparkContext.broadcast(bit_table(keys, bits))

    @F.arrow_udf("boolean")
    def check(values: pa.Array) -> pa.Array:
        return pa.array(may_have(shared.value, values.to_numpy(zero_copy_only=False).view(np.uint64)))

    return check
