"""Rule out rows before a join, so that their texts are not shuffled for nothing."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The size of every bitmap, whatever the number of keys: 4 MB.
BITS = 1 << 25
_PER_BUCKET = 1 << 15  # what Spark's bitmap functions put in one row


def _bit(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def possibly_among(keys: DataFrame, key: str) -> Callable[[Column], Column]:
    """A condition that is true for all of ``keys`` and for few other values, as long as there are not many millions of them.

    With more keys it rules out less, but never one of them.  Nulls are keys like any other.
    """
    bit = _bit(F.col(key)) + 1  # Spark's buckets count from 1
    rows = keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros(BITS // 8, np.uint8)
    for row in rows:
        start = (row["bucket"] - 1) * _PER_BUCKET // 8
        bits[start:start + _PER_BUCKET // 8] = np.frombuffer(row["bits"], np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bits)

    def is_set(positions: pa.Array) -> pa.Array:
        at = positions.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return lambda value: F.arrow_udf(is_set, "boolean")(_bit(value))
