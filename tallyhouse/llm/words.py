"""Words and word shingles of UTF-8 texts, as numpy arrays inside Arrow tasks.

A word is a run of digits, letters and non-ASCII characters; A-Z count as a-z.
Every byte of a non-ASCII character is 0x80 or more, so words can be found and
hashed on the bytes without decoding them.  Hashes are the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

IS_WORD = np.zeros(256, bool)
IS_WORD[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
IS_WORD[0x80:] = True

# Words are hashed in slices of about this many bytes, which bounds the memory of a long text.
SLICE_BYTES = 1 << 18

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that each output bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
# A-Z count as a-z.
CASELESS_VALUES = BYTE_VALUES.copy()
CASELESS_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE, SLICE_BYTES + 1), _powers(_INVERSE, SLICE_BYTES + 1)


def use_small_batches(spark: SparkSession) -> None:
    """Send texts to Python workers by the thousand, as Spark's 10,000 rows at once take hundreds of MB in each worker."""
    if int(spark.conf.get(_BATCH_ROWS)) > 1000:
        spark.conf.set(_BATCH_ROWS, "1000")


def texts_as_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column; a null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield data[start:end]


def word_spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word."""
    flags = np.zeros(len(text) + 2, np.int8)
    flags[1:-1] = IS_WORD[text]
    edges = np.flatnonzero(flags[1:] != flags[:-1])
    return edges[::2], edges[1::2]


def hash_words(text: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               values: np.ndarray = CASELESS_VALUES) -> np.ndarray:
    """A 64-bit hash of each span of bytes; ``starts`` and ``ends`` both ascend."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        start = int(starts[first])
        last = max(int(np.searchsorted(ends, start + SLICE_BYTES, "right")), first + 1)
        part = text[start:int(ends[last - 1])]
        powers, inverses = _POWERS, _INVERSES
        if len(part) >= len(powers):  # one word longer than a slice
            powers, inverses = _powers(_BASE, len(part) + 1), _powers(_INVERSE, len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * powers[:len(part)], out=sums[1:])
        a, b = starts[first:last] - start, ends[first:last] - start
        out[first:last] = mix((sums[b] - sums[a]) * inverses[a] + (b - a).astype(np.uint64))
        first = last
    return out


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; of all words if there are fewer, and nothing if there is none."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = out * _BASE + words[k:k + len(out)]
    return mix(out + np.uint64(size))
