"""Near-duplicate documents by consistent weighted sampling of word shingles.

Texts are multisets of five-word shingles, weighted by frequency in the text and
rarity in the corpus.  Improved consistent weighted sampling draws shingles such
that two texts draw the same one with a probability equal to their weighted
Jaccard similarity.  Texts that agree on a whole band of draws are candidates;
their similarity is then computed in full.  In large sets of candidates, texts are
first compared with a few central ones; pairs that this leaves apart are found by
their rarest shingles, of which similar texts must share one.  Exact copies are one
text from the start, so their number does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bitmap import possibly_among
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.words import hash_words, mix, shingles, texts_as_bytes, use_small_batches, word_spans

SHINGLE_WORDS = 5
BANDS, ROWS = 12, 4
# Corpus frequencies are counted in this many hash buckets.
BUCKETS = 1 << 18
# The least weight of a shingle, however common: text shared by thousands of near copies is common too.
LEAST_RARITY = 0.7
# Buckets of up to this many texts are compared pair by pair, larger ones through leaders first.
SMALL_BUCKET = 8

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """65,536 draws of r and of ln c, both from Gamma(2, 1)."""
    u = np.random.Generator(np.random.PCG64(5)).random((4, 1 << 16))
    return -np.log(u[0] * u[1]).astype(np.float32), np.log(-np.log(u[2] * u[3])).astype(np.float32)


_R, _LN_C = _tables()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", *, similarity: float = 0.8) -> DataFrame:
    """Group documents whose texts are copies or near copies.

    Returns the documents without their text, and with ``class_id``, the least
    ``key`` of the group (null if the group has none), ``class_size``, its rows,
    ``class_hash``, which tells groups apart, and ``text_hash``, the same for exact
    copies.  Input columns of these names are replaced.

    Two texts are linked if their weighted Jaccard similarity, or that of their
    plain sets of shingles, is at least ``similarity``; groups are the connected
    texts.

    Null texts count as empty, and empty texts are copies of each other.  Texts
    of fewer than five words have one shingle; texts without words are linked to
    exact copies only.  Repeated rows are copies.
    """
    use_small_batches(docs.sparkSession)
    results = ["class_id", "class_size", "class_hash", "text_hash"]
    names = [c for c in docs.columns if c.lower() not in (text.lower(), *results)]
    docs = docs.withColumn("_text", F.coalesce(F.col(text), F.lit(""))).withColumn("text_hash", F.md5("_text"))
    texts = docs.select("text_hash", "_text")
    rarity = docs.sparkSession.sparkContext.broadcast(shingle_rarity(texts.select("_text")))
    groups = connected_components(similar_texts(texts, rarity, similarity))

    classed = (docs.select(*[F.col(f"`{c}`") for c in names], "text_hash")
               .join(groups, F.col("text_hash") == F.col("node"), "left")
               .withColumn("class_hash", F.coalesce("component", "text_hash")))
    classes = classed.groupBy(F.col("class_hash").alias("_of")).agg(F.min(key).alias("class_id"), F.count("*").alias("class_size"))
    # Written out, so that Spark can split the join where one group is large.
    return (classed.join(classes.checkpoint(), F.col("class_hash") == F.col("_of"))
            .select(*[F.col(f"`{c}`") for c in names], *results))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", *, similarity: float = 0.8) -> DataFrame:
    """Keep one document of each group of copies and near copies: that with the least ``key``, null being the least."""
    groups = near_duplicates(docs.select(key, text), key, text, similarity=similarity)
    kept = (groups.groupBy("class_hash").agg(F.min(F.struct(F.col(key).alias("id"), "text_hash")).alias("_kept"))
            .select("_kept.id", "_kept.text_hash"))
    own_hash = F.md5(F.coalesce(F.col(text), F.lit("")))
    # Repeated rows have the same key and text, and one of them stays.
    return (docs.withColumns({"_key": F.col(key), "_hash": own_hash})
            .join(kept, F.col("_key").eqNullSafe(F.col("id")) & (F.col("_hash") == F.col("text_hash")), "left_semi")
            .dropDuplicates(["_key", "_hash"]).drop("_key", "_hash"))


def _text_shingles(data: np.ndarray) -> np.ndarray:
    """The sorted shingle hashes of a text, repeats included."""
    found = shingles(hash_words(data, *word_spans(data)), SHINGLE_WORDS)
    return np.sort((found >> np.uint64(32)).astype(np.uint32))


def shingle_rarity(texts: DataFrame) -> np.ndarray:
    """The rarity of each hash bucket of shingles, by its share of all shingles: 1 for an average one, more for rarer ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for data in texts_as_bytes(batch.column(0)):
                found = np.unique(_text_shingles(data))
                np.add.at(total, found & np.uint32(BUCKETS - 1), 1)
        present = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(total[present])], ["bucket", "n"])

    total = np.zeros(BUCKETS)
    counted = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total[counted["bucket"].to_numpy()] = counted["n"]
    return (np.log(max(total.sum(), 1) / np.maximum(total, 1)) / np.log(BUCKETS)).astype(np.float32)


def _weights(found: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a sorted array, and their weights: (1 + ln frequency) * rarity, that from LEAST_RARITY to 1."""
    distinct, n = np.unique(found, return_counts=True)
    rare = np.clip(rarity[distinct & np.uint32(BUCKETS - 1)], LEAST_RARITY, 1)
    return distinct, (1 + np.log(n.astype(np.float32))) * rare


def sample(distinct: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One consistent weighted sample for each seed, as a hash of the shingle and its quantized weight."""
    out = np.empty(len(_SEEDS), np.uint64)
    keys, ln_w = mix(distinct.astype(np.uint64) + np.uint64(1)), np.log(weights).astype(np.float32)
    step = max(1, (1 << 15) // len(distinct))
    for first in range(0, len(_SEEDS), step):
        z = keys * _SEEDS[first:first + step, None]
        z ^= z >> np.uint64(31)
        r, ln_c = _R[z & np.uint64(0xFFFF)], _LN_C[(z >> np.uint64(16)) & np.uint64(0xFFFF)]
        beta = (z >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
        t = np.floor(ln_w / r + beta)
        ln_a = ln_c - r * (t - beta + 1)
        best = ln_a.argmin(1)
        at = np.arange(len(best)), best
        out[first:first + step] = keys[best] + t[at].astype(np.int64).astype(np.uint64)
    return out


def _bands(rarity: Broadcast):
    """Text to one hash for each band of samples; none for a text without words."""

    def bands(texts: pa.Array) -> pa.Array:
        found = []
        for data in texts_as_bytes(texts):
            own = _text_shingles(data)
            if not len(own):
                found.append([])
                continue
            drawn = mix(sample(*_weights(own, rarity.value)) * _SEEDS).reshape(BANDS, ROWS)
            found.append(mix(drawn.sum(1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
        return pa.array(found, pa.list_(pa.int64()))

    return F.arrow_udf(bands, "array<bigint>").asNondeterministic()


def similar_texts(texts: DataFrame, rarity: Broadcast, similarity: float) -> DataFrame:
    """Links (a, b) between the hashes of different texts (text_hash, _text) that connect all similar ones."""
    drawn = texts.select("text_hash", _bands(rarity)(F.col("_text")).alias("bands"))
    drawn = drawn.groupBy("text_hash").agg(F.first("bands").alias("bands"))
    drawn = drawn.select("text_hash", F.explode("bands").alias("band"))
    sizes = drawn.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    # Texts that share a band with others; those that share most are central to their group.
    shared = drawn.join(sizes, "band").checkpoint()
    centrality = shared.groupBy("text_hash").agg(F.sum("n").alias("centrality"))
    shared = shared.join(centrality, "text_hash").checkpoint()

    small = shared.where(F.col("n") <= SMALL_BUCKET).select("band", "text_hash")
    pairs = small.select("band", F.col("text_hash").alias("a")).join(
        small.select("band", F.col("text_hash").alias("b")), "band").where("a < b").select("a", "b")
    large = shared.where(F.col("n") > SMALL_BUCKET)
    pairs = pairs.unionByName(_with_leaders(large, F.struct("centrality", "text_hash"))).distinct().checkpoint()
    packed = _packed(texts, shared.select("text_hash").distinct()).checkpoint()
    links = _verify(pairs, packed, rarity, similarity).checkpoint()

    # Texts that differ from the centre of their group may still be similar to others in it.
    linked = links.select(F.col("a").alias("text_hash")).union(links.select("b")).distinct()
    alone = large.join(linked, "text_hash", "left_anti").select("text_hash").distinct()
    more = _with_leaders(large, F.struct(F.xxhash64("band", "text_hash"), "text_hash"))
    more = (more.join(alone, F.col("b") == F.col("text_hash"), "left_semi").distinct()
            .join(pairs, ["a", "b"], "left_anti").checkpoint())
    groups = connected_components(links.unionByName(_verify(more, packed, rarity, similarity)))

    # Where a large bucket still has several groups, similar texts may be in different ones.
    group = F.coalesce("component", "text_hash")
    large = large.join(groups, F.col("text_hash") == F.col("node"), "left").select("band", "text_hash", group.alias("group"))
    several = large.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    apart = large.join(several, "band", "left_semi").select("text_hash", "group").distinct().checkpoint()
    rest = _pairs_apart(apart, packed, rarity, similarity).checkpoint()
    return (groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            .unionByName(_verify(rest, packed, rarity, similarity)))


def _pairs_apart(texts: DataFrame, packed: DataFrame, rarity: Broadcast, similarity: float) -> DataFrame:
    """All pairs of ``texts`` (text_hash, group) of different groups that can be similar, and few others.

    With the shingles of each text in one order, rarest first, the first one that two
    texts share has all that they share behind it.  So it stands where enough of
    both texts is left, by number or by weight, for the similarity wanted.
    """
    def rarest(shingles_of: pa.Array) -> pa.Array:
        return pa.array([_first_shingles(np.frombuffer(own.as_py(), np.uint32), rarity.value, similarity)
                         for own in shingles_of], pa.list_(kind))

    kind = pa.struct([("shingle", pa.int32()), ("n", pa.float32()), ("n_left", pa.float32()), ("w", pa.float32()),
                      ("w_left", pa.float32())])
    sql_kind = "array<struct<shingle: int, n: float, n_left: float, w: float, w_left: float>>"
    sizes = texts.groupBy(F.col("group").alias("_group")).agg(F.count("*").alias("size"))
    # Short ids: should two texts have the same, both are compared.
    ids = texts.select("text_hash", F.xxhash64("text_hash").alias("id"))
    rows = (texts.join(sizes, F.col("group") == F.col("_group")).join(packed, "text_hash")
            .select(F.xxhash64("text_hash").alias("id"), F.struct("size", F.xxhash64("group").alias("group")).alias("group"),
                    F.arrow_udf(rarest, sql_kind).asNondeterministic()(F.col("packed")).alias("rarest"))
            .select("id", "group", F.inline("rarest")).checkpoint())
    # Of two groups one is not the largest with the shingle, so the largest is never compared with itself.
    largest = rows.groupBy("shingle").agg(F.max("group").alias("largest"), F.min("group").alias("least")).where("largest != least")
    left = rows.join(largest.select("shingle", "largest"), "shingle").where("group != largest").drop("largest")

    # The share of both texts together that similar texts have in common, less what rounding may take.
    common = similarity / (1 + similarity) * (1 - 1e-5)
    enough = [F.least(F.col(f"l.{of}_left"), F.col(f"r.{of}_left")) >= common * (F.col(f"l.{of}") + F.col(f"r.{of}")) for of in "nw"]
    possible = (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.group") != F.col("r.group")) & (enough[0] | enough[1])
    # That much must be left of the smaller text by itself, which few common shingles fulfil.
    early = f"n_left >= {2 * common} * n or w_left >= {2 * common} * w"
    pairs = [a.alias("l").join(b.alias("r"), possible).select(F.least("l.id", "r.id").alias("x"), F.greatest("l.id", "r.id").alias("y"))
             for a, b in ((left.where(early), rows), (left, rows.where(early)))]
    return (pairs[0].union(pairs[1]).distinct()
            .join(ids.select(F.col("id").alias("x"), F.col("text_hash").alias("a")), "x")
            .join(ids.select(F.col("id").alias("y"), F.col("text_hash").alias("b")), "y").select("a", "b"))


def _first_shingles(found: np.ndarray, rarity: np.ndarray, similarity: float) -> list[dict]:
    """The rarest shingles of a text, one of which each similar text has, with the number and weight of all and of those from there on."""
    distinct, weights = _weights(found, rarity)
    order = np.lexsort((distinct, -rarity[distinct & np.uint32(BUCKETS - 1)]))
    left = np.cumsum(weights[order][::-1], dtype=np.float64)[::-1]
    n, needed = len(distinct), similarity * (1 - 1e-5)
    last = max(np.count_nonzero(np.arange(n, 0, -1) >= needed * n), np.count_nonzero(left >= needed * left[0]))
    return [{"shingle": shingle, "n": n, "n_left": n - at, "w": left[0], "w_left": left[at]}
            for at, shingle in enumerate(distinct[order[:last]].view(np.int32).tolist())]


def _with_leaders(shared: DataFrame, order: Column) -> DataFrame:
    """Pairs of the highest text of each band, by ``order``, as ``a``, with each other text, as ``b``."""
    leaders = shared.groupBy("band").agg(F.max_by("text_hash", order).alias("a"))
    return shared.join(leaders, "band").select("a", F.col("text_hash").alias("b")).where("a != b")


def _packed(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the ``wanted`` texts and perhaps a few others, once for each text_hash.

    Copies are reduced to one where they are read, so no task gets all of them.
    """

    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([_text_shingles(data).tobytes() for data in texts_as_bytes(texts)], pa.binary())

    shingles_of = F.arrow_udf(pack, "binary").asNondeterministic()(F.col("_text"))
    texts = texts.where(possibly_among(wanted, "text_hash")(F.col("text_hash")))
    return (texts.select("text_hash", shingles_of.alias("packed"))
            .groupBy("text_hash").agg(F.first("packed").alias("packed")))


def _verify(pairs: DataFrame, packed: DataFrame, rarity: Broadcast, similarity: float) -> DataFrame:
    """The pairs whose similarity, weighted or plain, reaches ``similarity``."""

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([_similarity(np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32), rarity.value)
                         >= similarity for a, b in zip(left, right)], pa.bool_())

    both = (pairs.join(packed.select(F.col("text_hash").alias("b"), F.col("packed").alias("right")), "b")
            .join(packed.select(F.col("text_hash").alias("a"), F.col("packed").alias("left")), "a"))
    return both.where(F.arrow_udf(similar, "boolean")(F.col("left"), F.col("right"))).select("a", "b")


def _similarity(left: np.ndarray, right: np.ndarray, rarity: np.ndarray) -> float:
    """The higher of the weighted and the plain Jaccard similarity of two sorted shingle arrays."""
    (a, of_a), (b, of_b) = _weights(left, rarity), _weights(right, rarity)
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    plain = len(at_a) / (len(a) + len(b) - len(at_a))
    common = np.minimum(of_a[at_a], of_b[at_b]).sum(dtype=np.float64)
    return max(plain, common / (of_a.sum(dtype=np.float64) + of_b.sum(dtype=np.float64) - common))
