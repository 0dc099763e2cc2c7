"""Consumer offsets: positions, lag, regressions and gaps in the record stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


POSITION_KEY = ("group_id", "topic", "partition")

# Offsets are split into blocks of this many consecutive values, so every
# window below sorts at most one block (or one row per block) per task,
# whatever the size of a partition.
OFFSET_BLOCK = 1 << 20


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition), the latest commit by time, the larger offset winning ties."""
    order = F.struct("committed_at", "committed_offset")
    return (commits.groupBy(*POSITION_KEY)
            .agg(F.max_by("committed_offset", order).alias("committed"),
                 F.max("committed_at").alias("committed_at")))


def end_offsets(messages: DataFrame) -> DataFrame:
    """Per (topic, partition), one past the largest offset in the record stream."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each group's committed position trails the end of each partition."""
    latest = latest_commits(commits)
    ends = end_offsets(messages)
    joined = latest.join(ends, ["topic", "partition"], "left")
    return joined.select(*POSITION_KEY, "committed", "committed_at", "end_offset",
                         (F.col("end_offset") - F.col("committed")).alias("lag"))


def resume_offsets(commits: DataFrame, messages: DataFrame, group: str) -> DataFrame:
    """Per (topic, partition) of the stream, the offset a restart of ``group`` begins at.

    The latest commit's offset, or the partition's first offset when the group
    never committed there.
    """
    latest = latest_commits(commits.where(F.col("group_id") == group)).drop("group_id")
    firsts = messages.groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"))
    joined = firsts.join(latest, ["topic", "partition"], "left")
    return joined.select("topic", "partition",
                         F.coalesce("committed", "first_offset").alias("resume_offset"))


def offset_regressions(commits: DataFrame) -> DataFrame:
    """Commits that moved a position below the largest offset committed before them.

    Exact repeats count once.  The running maximum is computed in two levels
    so that no window holds a whole partition's history: a maximum per day
    block, carried forward over blocks, then a running maximum inside each block.
    """
    distinct = commits.select(*POSITION_KEY, "committed_at", "committed_offset").distinct()
    blocked = distinct.withColumn("__block", F.date_trunc("day", "committed_at"))
    block_max = (blocked.groupBy(*POSITION_KEY, "__block")
                 .agg(F.max("committed_offset").alias("__block_max")))
    over_blocks = Window.partitionBy(*POSITION_KEY).orderBy("__block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.withColumn("__before_block", F.max("__block_max").over(over_blocks)) \
        .drop("__block_max")
    in_block = Window.partitionBy(*POSITION_KEY, "__block") \
        .orderBy("committed_at", "committed_offset").rowsBetween(Window.unboundedPreceding, -1)
    running = blocked.withColumn("__in_block", F.max("committed_offset").over(in_block))
    joined = running.join(carried, [*POSITION_KEY, "__block"], "inner")
    previous = F.greatest("__in_block", "__before_block")
    return (joined.withColumn("previous_max", previous)
            .where(F.col("committed_offset") < F.col("previous_max"))
            .select(*POSITION_KEY, "committed_at", "committed_offset", "previous_max",
                    (F.col("previous_max") - F.col("committed_offset")).alias("rewound")))


def offset_gaps(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of offsets missing between a partition's first and last offset.

    Gaps inside a block of ``block`` consecutive offsets come from a window
    over that block; gaps that cross block borders come from a window over
    the per-block minimum and maximum offsets.  Both share one shuffle by
    block; copies of a record make no gap, so they need no step of their own.
    """
    key = ("topic", "partition")
    present = (messages.select(*key, "offset", F.floor(F.col("offset") / F.lit(block)).alias("__block"))
               .repartition(*key, "__block"))
    in_block = Window.partitionBy(*key, "__block").orderBy("offset")
    inner = (present.withColumn("__prev", F.lag("offset").over(in_block))
             .where(F.col("__prev").isNotNull() & (F.col("offset") > F.col("__prev") + 1))
             .select(*key, (F.col("__prev") + 1).alias("gap_start"),
                     (F.col("offset") - 1).alias("gap_end")))
    edges = present.groupBy(*key, "__block").agg(F.min("offset").alias("__lo"),
                                                 F.max("offset").alias("__hi"))
    over_blocks = Window.partitionBy(*key).orderBy("__block")
    across = (edges.withColumn("__prev_hi", F.lag("__hi").over(over_blocks))
              .where(F.col("__prev_hi").isNotNull() & (F.col("__lo") > F.col("__prev_hi") + 1))
              .select(*key, (F.col("__prev_hi") + 1).alias("gap_start"),
                      (F.col("__lo") - 1).alias("gap_end")))
    gaps = inner.unionByName(across)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


# Result SQL (DuckDB) over the whole tables.

LATEST_COMMITS_SQL = """
SELECT group_id, topic, "partition",
  arg_max(committed_offset, (committed_at, committed_offset)) AS committed,
  MAX(committed_at) AS committed_at
FROM offset_commits GROUP BY group_id, topic, "partition"
"""

CONSUMER_LAG_SQL = f"""
WITH c AS ({LATEST_COMMITS_SQL}),
e AS (SELECT topic, "partition", MAX("offset") + 1 AS end_offset FROM order_messages GROUP BY topic, "partition")
SELECT c.group_id, c.topic, c."partition", c.committed, timezone('UTC', c.committed_at) AS committed_at, e.end_offset,
  e.end_offset - c.committed AS lag
FROM c LEFT JOIN e ON e.topic = c.topic AND e."partition" = c."partition"
"""

OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM order_messages),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM d)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE prev IS NOT NULL AND "offset" > prev + 1
"""

OFFSET_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset FROM offset_commits),
m AS (SELECT *, MAX(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
        ORDER BY committed_at, committed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
      FROM d)
SELECT group_id, topic, "partition", timezone('UTC', committed_at) AS committed_at, committed_offset, previous_max,
  previous_max - committed_offset AS rewound
FROM m WHERE committed_offset < previous_max
"""
