"""Remove passages that occur more than once anywhere in a corpus, found with suffix arrays.

A passage counts if a string of 200 bytes occurs at two places.  All such
strings are dealt to shards by their content: each is filed under the 32-byte
piece in it with the least hash, so equal strings meet in one shard.  Neighbouring
strings with the same piece travel as one segment.

A piece that occurs once settles its segment, and so do segments that are equal
as a whole.  Only segments that share a piece but differ go into a shard's suffix
array, where repeated strings stand next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bitmap import possibly_among
from tallyhouse.llm.suffix_array import permuted_common_prefixes, suffix_array
from tallyhouse.llm.words import BYTE_VALUES, hash_words, mix, texts_as_bytes, use_small_batches

LENGTH = 200
PIECE = 32
# Texts are cut up in slices of this many string starts, which bounds the memory of a long text.
SLICE = 1 << 18
# Segments in a suffix array; a piece with more segments than that has its strings counted by hash instead.
SHARD_SEGMENTS = 2000
# Strings of one piece that are counted together.
BUCKET_STRINGS = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_RUNS = "array<struct<start: bigint, end: bigint>>"
_SEGMENT = "text_id binary, piece bigint, content bigint, start bigint, n int"
_DEALT = pa.list_(pa.struct([("bucket", pa.int64()), ("hashes", pa.list_(pa.int64())), ("at", pa.list_(pa.int32()))]))


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Cut from each text all bytes in any 200-byte string that also starts elsewhere, in its own text or another.

    Returns the documents without their text, and with ``n_bytes``, the length of
    the text in UTF-8; ``n_removed``; ``n_spans``, the runs removed; and ``kept``,
    the other bytes joined, which can end inside a character at a cut.  Input
    columns of these names are replaced.

    What repeats is judged on the texts as they are, so no copy survives for
    being first.  Null and empty texts, and those of under 200 bytes, lose
    nothing.  Repeated rows are copies and lose everything from 200 bytes on.
    """
    use_small_batches(docs.sparkSession)
    results = ["n_bytes", "n_removed", "n_spans", "kept"]
    names = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), *results)]
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    docs = docs.select(*names, data.alias("_data"), F.unhex(F.md5(data)).alias("_id"))
    spans = repeated_spans(docs.select(F.col("_id").alias("text_id"), F.col("_data").alias("data")))

    def keep(done, span):
        return F.struct(span["end"].alias("at"), F.concat(done["kept"], F.substring(
            F.col("_data"), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))).alias("kept"))

    none = F.array().cast(_RUNS)
    spans = spans.checkpoint()
    # Only texts that lose something are shuffled to meet their spans.
    cut = docs.withColumn("_cut", possibly_among(spans, "text_id")(F.col("_id")))
    whole = cut.where("not _cut").withColumn("_spans", none)
    docs = (cut.where("_cut").join(spans, F.col("_id") == F.col("text_id"), "left").withColumn("_spans", F.coalesce("spans", none))
            .select(*whole.columns).unionByName(whole))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(b"").alias("kept"))
    kept = F.aggregate("_spans", start, keep, lambda done: F.concat(done["kept"], F.substring(
        F.col("_data"), (done["at"] + 1).cast("int"), F.octet_length("_data"))))
    removed = F.aggregate("_spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return docs.select(*names, F.octet_length("_data").cast("bigint").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("_spans").cast("bigint").alias("n_spans"), kept.alias("kept"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """The merged ``spans`` (start, end) of repeated strings in each text, by ``text_id``; no row for a text without any."""
    segments = texts.where(F.octet_length("data") >= LENGTH).mapInArrow(_segments, _SEGMENT)
    pieces = segments.groupBy("piece").agg(F.count("*").alias("_places"), F.min("content").alias("_a"), F.max("content").alias("_b"))
    # Written out, so that Spark can split the join where one piece has many places.
    pieces = pieces.where("_places > 1").select("piece", (F.col("_a") != F.col("_b")).alias("differ")).checkpoint()
    # Most segments have a piece of their own, and are left out before the shuffle.
    segments = segments.where(possibly_among(pieces, "piece")(F.col("piece"))).join(pieces, "piece").checkpoint()

    whole = segments.where("not differ").select("text_id", "start", (F.col("start") + F.col("n") - 1 + LENGTH).alias("end"))
    differ = segments.where("differ")
    runs = _repeats_in_shards(texts, differ)
    part = (differ.join(runs, ["piece", "content"]).withColumn("run", F.explode("runs"))
            .select("text_id", (F.col("start") + F.col("run.start")).alias("start"),
                    (F.col("start") + F.col("run.end")).alias("end")))
    # A set, as copies of a text give the same spans.
    return (whole.unionByName(part).groupBy("text_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
            .select("text_id", F.arrow_udf(_merged, _RUNS)("spans").alias("spans")))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts into runs of neighbouring 200-byte strings that have the same least piece at the same place."""
    for batch in batches:
        ids, found = batch.column(0).to_pylist(), []
        for text_id, data in zip(ids, texts_as_bytes(batch.column(1))):
            for first in range(0, len(data) - LENGTH + 1, SLICE):
                piece, start, n = _cut(data[first:first + SLICE + LENGTH - 1])
                content = hash_words(data[first:], start, start + n + LENGTH - 1, BYTE_VALUES)
                found.append((text_id, piece, content, start + first, n))
        if found:
            sizes = [len(x[1]) for x in found]
            which = np.repeat(np.arange(len(found)), sizes)
            columns = [np.concatenate([x[k] for x in found]) for k in range(1, 5)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.binary()).take(pa.array(which)), pa.array(columns[0].view(np.int64)),
                 pa.array(columns[1].view(np.int64)), pa.array(columns[2]), pa.array(columns[3].astype(np.int32))],
                ["text_id", "piece", "content", "start", "n"])


def _cut(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The piece's hash, the first string and the number of strings of each segment of one slice."""
    pieces = mix(_rolling(data, PIECE))
    # The low bits hold the position, so that the first of equal pieces counts.
    low = np.uint64(2 * SLICE - 1)
    least, width, size = (pieces & ~low) | np.arange(len(pieces), dtype=np.uint64), LENGTH - PIECE + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:len(least) - (width - size)], least[width - size:])
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return pieces[(least[start] & low).astype(np.int64)], start, np.diff(start, append=len(least))


def _rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` bytes, put together from runs of powers of two."""
    power, size, total, covered = BYTE_VALUES[data], 1, None, 0
    while True:
        if length & size:
            if total is None:
                total = power
            else:
                n = len(data) - covered - size + 1
                total = total[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + power[covered:covered + n]
            covered += size
        if covered == length:
            return total
        power = power[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + power[size:]
        size *= 2


def _repeats_in_shards(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """For each different segment, the ``runs`` of bytes in strings that occur elsewhere too."""
    distinct = segments.groupBy("piece", "content").agg(
        F.count("*").alias("places"), F.min(F.struct("text_id", "start", "n")).alias("at"))
    sizes = distinct.groupBy("piece").agg(F.count("*").alias("segments")).checkpoint()
    n_shards = (sizes.agg(F.sum("segments")).first()[0] or 0) // SHARD_SEGMENTS + 1
    # Fewer than there are shards, so every task can have them all.
    crowded = F.broadcast(sizes.where(F.col("segments") > SHARD_SEGMENTS))
    wanted = distinct.join(crowded, "piece", "left").groupBy(F.col("at.text_id").alias("text_id")).agg(
        F.collect_list(F.struct("piece", "content", "places", "segments", F.col("at.start").alias("start"),
                                F.col("at.n").alias("n"))).alias("cuts"))
    cut = F.inline(F.transform("cuts", lambda c: F.struct(
        c["piece"].alias("piece"), c["content"].alias("content"), c["places"].alias("places"), c["segments"].alias("segments"),
        F.substring(F.col("data"), (c["start"] + 1).cast("int"), c["n"] + LENGTH - 1).alias("bytes"))))
    wanted = wanted.checkpoint()
    # One of the copies of a text is enough; their cuts are the same.
    holding = texts.where(possibly_among(wanted, "text_id")(F.col("text_id"))).dropDuplicates(["text_id"])
    cuts = holding.join(wanted, "text_id").select(cut).checkpoint()

    shard = F.pmod(F.xxhash64("piece"), F.lit(n_shards))
    few = (cuts.where("segments is null").select(shard.alias("shard"), "piece", "content", "places", "bytes")
           .groupBy("shard").applyInArrow(_sort_shard, f"piece bigint, content bigint, runs {_RUNS}"))
    many = (_dealt_strings(cuts.where("segments is not null")).groupBy("piece", "bucket")
            .applyInArrow(_count_strings, f"piece bigint, content bigint, runs {_RUNS}")
            .groupBy("piece", "content").agg(F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"))
            .select("piece", "content", F.arrow_udf(_merged, _RUNS)("runs").alias("runs")))
    return few.unionByName(many)


def _dealt_strings(cuts: DataFrame) -> DataFrame:
    """The strings of segments as ``hashes`` and places (``at``), one row for each bucket that a segment has strings in.

    Equal strings of a piece share a bucket.  A piece has as many buckets as its ``segments`` fill.
    """
    buckets = F.floor(F.col("segments") * (LENGTH - PIECE + 1) / BUCKET_STRINGS) + 1
    deal = F.arrow_udf(_deal, "array<struct<bucket: bigint, hashes: array<bigint>, at: array<int>>>")
    return cuts.select("piece", "content", "places", F.inline(deal("bytes", buckets)))


def _deal(segments: pa.Array, buckets: pa.Array) -> pa.Array:
    rows = []
    for data, n in zip(texts_as_bytes(segments), buckets.to_pylist()):
        hashes = mix(_rolling(data, LENGTH))
        bucket = hashes % np.uint64(n)
        rows.append([{"bucket": int(b), "hashes": hashes[bucket == b].view(np.int64), "at": np.flatnonzero(bucket == b).astype(np.int32)}
                     for b in np.unique(bucket)])
    return pa.array(rows, _DEALT)


def _count_strings(bucket: pa.Table) -> pa.Table:
    """The runs of bytes in each segment's strings that occur elsewhere too, of the strings in one bucket."""
    hashes, at = (bucket[name].combine_chunks() for name in ("hashes", "at"))
    segment = np.repeat(np.arange(len(bucket)), np.diff(hashes.offsets.to_numpy()))
    _, which = np.unique(hashes.flatten().to_numpy(), return_inverse=True)
    repeated = np.bincount(which, bucket["places"].to_numpy()[segment])[which] > 1
    runs = _runs(segment[repeated], at.flatten().to_numpy()[repeated], len(bucket))
    return pa.table({"piece": bucket["piece"], "content": bucket["content"], "runs": runs})


def _sort_shard(shard: pa.Table) -> pa.Table:
    """The runs of bytes in each segment's strings that occur elsewhere: neighbours in the suffix array that share 200 bytes."""
    segments = list(texts_as_bytes(shard["bytes"].combine_chunks()))
    sizes = np.array([len(data) for data in segments])
    ends = np.cumsum(sizes)
    # A zero ends each segment; no string contains one.
    text = np.insert(np.concatenate(segments).astype(np.int16) + 1, ends, 0)
    array = suffix_array(text)
    shared = permuted_common_prefixes(text, array) >= LENGTH
    repeated = shared.copy()
    repeated[array[:-1][shared[array[1:]]]] = True
    # The segment of each string, and its place there.
    n = sizes - LENGTH + 1
    segment = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(segment)) - (np.cumsum(n) - n)[segment]
    repeated = repeated[(ends - sizes)[segment] + segment + at] | (shard["places"].to_numpy() > 1)[segment]
    return pa.table({"piece": shard["piece"], "content": shard["content"], "runs": _runs(segment[repeated], at[repeated], len(n))})


def _runs(segment: np.ndarray, at: np.ndarray, n_segments: int) -> pa.Array:
    """The runs of bytes that strings at these places cover in each segment; segments and places ascend."""
    offsets = np.append(0, np.cumsum(np.bincount(segment, minlength=n_segments)))
    return _merged(_spans(offsets, at.astype(np.int64), at.astype(np.int64) + LENGTH))


def _spans(offsets: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"]))


def _merged(spans: pa.Array) -> pa.Array:
    """Join sorted spans that overlap or touch."""
    sizes = spans.value_lengths().fill_null(0).to_numpy()
    start, end = (x.to_numpy() for x in spans.flatten().flatten())
    # Rows are set apart, so that no span reaches into the next row.
    row = np.repeat(np.arange(len(sizes)), sizes)
    apart = row * (end.max(initial=0) + 1)
    reached = np.maximum.accumulate(end + apart)
    first = np.append(True, (start + apart)[1:] > reached[:-1])[:len(row)]
    last = np.append(first[1:], True)[:len(row)]
    offsets = np.append(0, np.cumsum(np.bincount(row[first], minlength=len(sizes))))
    return _spans(offsets, start[first], (reached - apart)[last])
