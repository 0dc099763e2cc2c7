"""Benchmark decontamination: find benchmark passages in a corpus with a prefix-filtered set join.

Each benchmark item gives windows of 13 consecutive words.  A text can only hold
a window if it holds the window's rarest word, so each window is filed under that
one word, by the word's frequency in the whole corpus.  Texts are looked up by
their words; a window that would not fit at that position is skipped, and the
rest are compared word by word.  The corpus is read twice and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import hash_words, texts_as_bytes, word_spans

RESULTS = ["n_words", "n_hit", "item_ids", "hit_spans", "contaminated"]
_FOUND = "struct<n_words: bigint, item_ids: array<string>, starts: array<bigint>, ends: array<bigint>>"


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", *, window: int = 13,
                       one_in: int = 20, block_words: int = 2_000_000) -> DataFrame:
    """Mark the documents that hold passages of ``benchmark`` (item_id, text).

    Adds ``n_words``; ``n_hit``, the words inside any benchmark window;
    ``item_ids``, the items found, sorted; ``hit_spans``, the runs of hit words,
    as word positions from ``start`` up to ``end``; and ``contaminated``, true if
    at least one word in ``one_in`` is hit.  Input columns of these names are
    replaced.

    An item of fewer than ``window`` words is one window; one without words is
    never found.  Null and empty texts have no words and are clean.  An item
    without an id is reported as "".  Repeated rows are each judged alone.  An
    empty benchmark leaves all documents clean.

    The benchmark is sent to the executors in blocks of about ``block_words``
    words.  Each block after the first costs another pass over the documents,
    which are kept in the checkpoint folder in between.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in RESULTS])
    found = docs.withColumn("_found", F.lit(None).cast(_FOUND))
    for number, items in enumerate(_blocks(benchmark, block_words)):
        if number:
            found = found.checkpoint()
        index = docs.sparkSession.sparkContext.broadcast(_index(items, window, docs.select(text)))
        found = found.withColumn("_found", _finder(index)(F.col(text), F.col("_found")))
    spans = F.arrays_zip(F.col("_found.starts").alias("start"), F.col("_found.ends").alias("end"))
    hit = F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return (found.withColumns({"n_words": F.col("_found.n_words"), "n_hit": hit,
                               "item_ids": F.col("_found.item_ids"), "hit_spans": spans})
            .withColumn("contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))
            .drop("_found"))


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The items as (id, word hashes), in lists of about ``block_words`` words; at least one list."""
    block, size, blocks = [], 0, 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        data = np.frombuffer((text or "").encode(), np.uint8)
        words = hash_words(data, *word_spans(data))
        if len(words):
            block.append((item_id or "", words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size, blocks = [], 0, blocks + 1
    if block or not blocks:
        yield block


def _index(items: list[tuple[str, np.ndarray]], window: int, texts: DataFrame) -> dict:
    """The windows of the items, sorted by the hash of their rarest word in ``texts``."""
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words in items)]))
    counts = np.zeros(len(vocabulary), np.int64)
    if len(vocabulary):
        shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
        for word, n in _word_counts(texts, shared).toLocalIterator():
            counts[word] = n
    rows, lengths, of_item = [], [], []
    for number, (_, words) in enumerate(items):
        length = min(window, len(words))
        view = np.lib.stride_tricks.sliding_window_view(words, length)
        rows.append(np.pad(view, ((0, 0), (0, window - length))))
        lengths += [length] * len(view)
        of_item += [number] * len(view)
    windows = np.concatenate([np.zeros((0, window), np.uint64), *rows])
    lengths = np.array(lengths, np.int64)
    inside = np.arange(window) < lengths[:, None]
    frequency = np.full(windows.shape, np.inf)
    frequency[inside] = counts[np.searchsorted(vocabulary, windows[inside])]
    offset = frequency.argmin(1)
    key = windows[np.arange(len(windows)), offset]
    order = np.argsort(key, kind="stable")
    keys, first = np.unique(key[order], return_index=True)
    return {"keys": keys, "first": np.append(first, len(order)), "offset": offset[order], "length": lengths[order],
            "windows": windows[order], "item": np.array(of_item, np.int64)[order],
            "ids": [item_id for item_id, _ in items]}


def _word_counts(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """How often each word of the sorted ``vocabulary`` occurs in all texts: (its position, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for data in texts_as_bytes(batch.column(0)):
                words = hash_words(data, *word_spans(data))
                at = _positions(known, words)
                total += np.bincount(at[at >= 0], minlength=len(known))
        present = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(total[present])], ["word", "n"])

    return texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _positions(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The position of each word in the sorted array ``known``, or -1."""
    at = np.searchsorted(known, words)
    at[at == len(known)] = 0
    return np.where(known[at] == words, at, -1) if len(known) else np.full(len(words), -1)


def _find(words: np.ndarray, index: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that occur in a text: their first word, the word after their last, and their item."""
    key = _positions(index["keys"], words)
    at = np.flatnonzero(key >= 0)
    first, last = index["first"][key[at]], index["first"][key[at] + 1]
    # One line for each window filed under each word found.
    n = last - first
    window = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
    start = np.repeat(at, n) - index["offset"][window]
    fits = (start >= 0) & (start + index["length"][window] <= len(words))
    start, window = start[fits], window[fits]
    for k in range(index["windows"].shape[1]):
        inside = k < index["length"][window]
        same = ~inside | (words[np.minimum(start + k, len(words) - 1)] == index["windows"][window, k])
        start, window = start[same], window[same]
    return start, start + index["length"][window], index["item"][window]


def _finder(index: Broadcast):
    """A column function: what the windows of ``index`` add to what earlier blocks found in a text."""

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found = []
        for data, before in zip(texts_as_bytes(texts), earlier.to_pylist()):
            words = hash_words(data, *word_spans(data))
            starts, ends, items = _find(words, index.value)
            ids = {index.value["ids"][i] for i in np.unique(items).tolist()}
            if before:
                starts, ends = np.append(starts, before["starts"]), np.append(ends, before["ends"])
                ids |= set(before["item_ids"])
            edges = np.zeros(0, np.int64)
            if len(starts):
                depth = np.zeros(len(words) + 2, np.int64)
                np.add.at(depth, starts.astype(np.int64) + 1, 1)
                np.add.at(depth, ends.astype(np.int64) + 1, -1)
                edges = np.flatnonzero(np.diff(depth.cumsum() > 0))
            found.append({"n_words": len(words), "item_ids": sorted(ids),
                          "starts": edges[::2].tolist(), "ends": edges[1::2].tolist()})
        kind = pa.struct([("n_words", pa.int64()), ("item_ids", pa.list_(pa.string())),
                          ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))])
        return pa.array(found, kind)

    return find.asNondeterministic()  # else Spark may run it once for each use of its result
