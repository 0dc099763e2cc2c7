"""Mix the sources of a corpus to target weights with Sainte-Laguë apportionment.

The mix is dealt out in blocks of a few words.  Sources win blocks one by one by
highest quotient ``target / (2 * won + 1)``, which gives whole quotas that follow
the targets.  Each source's quota is dealt to its shards in the same way, by
their size, and a shard fills its quota from its documents in a seeded order, so
most documents are taken whole or not at all.  Texts are read once, to count
their words; all else works on short rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
RESULTS = ["size", "source_size", "target", "taken"]


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", *, weights: tuple[int, ...] = (5, 2, 1),
                max_repeats: int = 3, block_words: int = 10, shard_words: int = 2_000_000, seed: int = 17,
                identity: tuple[str, ...] | None = None) -> DataFrame:
    """How many words of each document a mix by source weight takes.

    Sources, sorted by code point with null last, get ``weights`` in turn.  The
    mix has as many words as the corpus.  No source gives more than
    ``max_repeats`` times its words; what it can't give goes to the others by
    weight, until all fit.

    Returns the documents without their text, and with ``size``, the document's
    words (null text: 0); ``source_size`` and ``target``, those of its source;
    and ``taken``, the words that the mix takes, repeats counted: from 0 to
    ``max_repeats`` times ``size``.  Input columns of these names are replaced.

    The same rows and ``seed`` give the same mix.  The columns in ``identity``, by
    default all, decide the seeded order of the documents.  Repeated rows are separate
    documents.  An empty table stays empty, and a source without words has a
    target of 0.  A shard holds about ``shard_words`` words, so a large source
    has many.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), *RESULTS)]
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")
    order = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`").cast("string") for c in identity or docs.columns])
    sized = docs.select(*kept, size.alias("size"), order.alias("_order")).checkpoint()

    sources = sized.groupBy(F.col(source).alias("_source")).agg(F.sum("size").alias("source_size"))
    sources = source_targets(sources, weights, max_repeats)
    blocks = F.ceil(F.sum("source_size").over(Window.partitionBy()) / block_words)
    sources = apportion(sources.withColumn("_blocks", blocks), [], "_source", "target", "_blocks", "_quota").checkpoint()

    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    sized = (sized.join(sources, F.col(source).eqNullSafe(F.col("_source")))
             .withColumn("_shard", F.pmod(F.xxhash64("_order"), shards)))
    quotas = (sized.groupBy("_source", "_shard", "_quota").agg(F.sum("size").alias("_words")))
    quotas = apportion(quotas, ["_source"], "_shard", "_words", "_quota", "_blocks")
    quotas = quotas.select(F.col("_source").alias("_of"), F.col("_shard").alias("_at"), "_words",
                           F.least(F.col("_blocks") * block_words, F.col("_words") * max_repeats).alias("_take"))

    before = F.sum("size").over(Window.partitionBy("_source", "_shard").orderBy("_order", "size")
                                .rowsBetween(Window.unboundedPreceding, -1))
    sized = sized.withColumn("_before", F.coalesce(before, F.lit(0)))
    sized = sized.join(quotas, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_shard") == F.col("_at")))
    # Whole rounds through the shard, then the documents at its start once more.
    rounds = F.when(F.col("_words") > 0, F.floor(F.col("_take") / F.col("_words"))).otherwise(0)
    rest = F.col("_take") - rounds * F.col("_words") - F.col("_before")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return sized.select(*kept, "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Add ``target``: each source's share of all words by weight, at most ``max_repeats`` times its own.

    Works on one row per source (_source, source_size).  Sources that reach their
    limit first come first; each is tried against what its predecessors leave.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights) + 1)
    sources = sources.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * float(max_repeats))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("_source"))
    before = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("_unit", (F.sum("source_size").over(everything) - before) / weight_left)
    full = F.col("_limit") <= F.col("_weight") * F.col("_unit")
    # The first source below its limit has the unit that holds for all others below theirs.
    sources = sources.withColumn("_full", full).withColumn(
        "_unit", F.min_by(F.when(~F.col("_full"), F.col("_unit")),
                          F.when(~F.col("_full"), F.struct(F.col("_limit") / F.col("_weight"), F.col("_source"))))
        .over(everything))
    target = F.when(F.col("_full"), F.col("_limit")).otherwise(F.col("_weight") * F.col("_unit"))
    return sources.select("_source", "source_size", target.alias("target"))


def apportion(parties: DataFrame, group: list[str], party: str, votes: str, seats: str, won: str) -> DataFrame:
    """Add ``won``: how many of the group's ``seats`` each party wins by highest ``votes / (2 * won + 1)``.

    The quotients down to a safe divisor are counted instead of listed.  Only
    the last few seats, fewer than two a party, are dealt by sorting quotients.
    """
    window = Window.partitionBy(*group)
    total, n = F.sum(votes).over(window), F.count("*").over(window)
    parties = parties.withColumns({"_total": total.cast("double"), "_n": n})
    share = F.when(F.col("_total") > 0, F.col(votes) / F.col("_total")).otherwise(F.lit(0.0))
    sure = F.greatest(F.floor(share * (F.col(seats) - F.col("_n") / 2) + 0.5), F.lit(0))
    parties = parties.withColumn("_share", share).withColumn("_sure", sure)
    parties = parties.withColumn("_open", F.col(seats) - F.sum("_sure").over(window))
    tries = F.sequence(F.lit(0), F.ceil(F.col("_share") * F.col("_n")).cast("int") + 1)
    last = parties.withColumn("_try", F.explode(tries))
    quotient = F.col("_share") / (2 * (F.col("_sure") + F.col("_try")) + 1)
    place = F.row_number().over(window.orderBy(quotient.desc(), F.col(party).asc_nulls_last(), "_try"))
    won_last = F.count_if((F.col("_place") <= F.col("_open")) & (F.col("_share") > 0))
    keys = [c for c in parties.columns if not c.startswith("_") or c in (*group, party, votes, seats)]
    return (last.withColumn("_place", place).groupBy(*keys, "_sure").agg(won_last.alias("_last"))
            .withColumn(won, F.col("_sure") + F.col("_last")).drop("_sure", "_last"))
