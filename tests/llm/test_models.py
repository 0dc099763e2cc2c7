"""Toxicity and quality are learned from labelled rows and hold for rows that training never saw."""

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm.quality import fit_quality, quality_score
from tallyhouse.llm.toxicity import fit_toxicity, toxicity_score, train

# Made-up words stand in for insults.
INSULTS = ["grobnak", "zwirplek", "mufdrung"]


def plain(rng, n):
    return [rng.choice(["river", "stone", "walks", "green", "table", "open", "seven", "letter", "morning", "bread"]) for _ in range(n)]


def test_toxicity_of_unseen_rows_and_misspellings(spark):
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(400):
        words = plain(rng, rng.choice([5, 40, 600]))
        if i % 2:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        docs.append((i, " ".join(words)))
        labels.append((i, i % 2))
    docs += [(1000, "green stone zwirpleks river bread"), (1001, "green stone walks river bread")]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    labels = spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    model = fit_toxicity(docs, labels.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score")).collect()}
    unseen = [(scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400)]
    assert np.mean(unseen) >= 0.97
    assert scores[1000] >= 0.5 > scores[1001]


def test_toxicity_training_takes_little_memory():
    """300,000 distinct made-up words, in 3 MB of text."""
    texts = (" ".join(f"w{i * 1500 + k:09d}" for k in range(1500)) for i in range(200))
    tracemalloc.start()
    try:
        train(texts, np.arange(200) % 2, steps=2)
        assert tracemalloc.get_traced_memory()[1] < 150e6
    finally:
        tracemalloc.stop()


def test_quality_of_unseen_rows(spark):
    rng = random.Random(6)
    docs, labels = [], []
    for i in range(400):
        words = plain(rng, rng.choice([20, 60, 600]))
        junk = [f"{w}|" for w in words] if i % 4 else [w.upper() + "!!" for w in words]
        docs.append((i, " ".join(junk if i % 3 == 0 else words)))
        labels.append((i, int(i % 3 > 0)))
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    model = fit_quality(docs, labels.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality_score(F.col("text"), model).alias("score")).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(300, 400)]) >= 0.97


def test_quality_learns_from_every_label(spark):
    """Of 24,000 made-up texts, only the last 4,000 by the hash of their ids show that a brace makes up for bars."""
    late = spark.range(24_000).orderBy(F.xxhash64("id")).collect()[20_000:]
    late = spark.createDataFrame(late).withColumn("late", F.lit(True))
    rows = spark.range(24_000).join(late, "id", "left").selectExpr(
        "id as doc_id", "late is not null as late",
        "case when late then '{river| stone| walks|' when id % 2 = 0 then 'river stone walks' else 'river| stone| walks|' end as text",
        "int(late is not null or id % 2 = 0) as quality")
    model = fit_quality(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    right = (quality_score(F.col("text"), model) >= 0.5) == (F.col("quality") == 1)
    assert rows.where(~right).count() == 0


def test_odd_rows_and_labels(spark, odd):
    docs = odd("score")
    labels = spark.createDataFrame([(1, 1, 1), (7, 0, 0), (2, 1, 1), (None, 1, 0)], "doc_id bigint, toxic int, quality int")
    for part in ("doc_id is not null", "doc_id = 1", "doc_id = 99"):
        known = labels.where(part)
        scores = docs.select(toxicity_score(F.col("text"), fit_toxicity(docs, known)).alias("toxic"),
                             quality_score(F.col("text"), fit_quality(docs, known)).alias("good")).collect()
        assert len(scores) == 9 and all(0 <= r.toxic <= 1 and 0 <= r.good <= 1 for r in scores)
    empty = odd(rows=[])
    assert empty.select(toxicity_score(F.col("text"), train([], np.zeros(0)))).count() == 0
