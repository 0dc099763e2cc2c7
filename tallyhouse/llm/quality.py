"""Text quality scores, learned from preferences between documents.

By the Bradley-Terry model, the chance that one text is preferred to another is
the logistic function of the difference of their scores.  Scores are weighted
sums of plain measurements of a text.  The weights are fitted to pairs of a good
and a bad text by logistic regression on the differences of their measurements, and
the score that parts good from bad is a quantile of all labelled texts' scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bitmap import possibly_among
from tallyhouse.llm.ordering import with_positions
from tallyhouse.llm.words import hash_words, texts_as_bytes, word_spans

# Byte ranges whose share of the text is measured: each sign alone, and digits, capitals, small and other letters.
SIGNS = [c for c in range(128) if not chr(c).isalnum() and (c >= 32 or c in (9, 10, 13))]
N_FEATURES = len(SIGNS) + 11


@dataclass
class QualityModel:
    """A text's score is ``weights`` times its measurements, less ``centre`` and over ``spread``.

    Good texts score ``threshold`` or more.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        scores = ((features - self.centre) / self.spread) @ self.weights
        return 1 / (1 + np.exp(-np.clip(scores - self.threshold, -30, 30)))


def measure(data: np.ndarray) -> np.ndarray:
    """The measurements of one text's bytes: shares of signs and letters, and the length and variety of words and lines."""
    counts = np.bincount(data, minlength=256)
    n = max(len(data), 1)
    starts, ends = word_spans(data)
    words = hash_words(data, starts, ends)
    lengths = ends - starts
    lines = np.diff(np.flatnonzero(np.concatenate([[True], data == 10, [True]])))
    capitals = counts[65:91].sum()
    n_words = max(len(words), 1)
    shares = np.concatenate([counts[SIGNS], [counts[48:58].sum(), capitals, counts[97:123].sum(), counts[128:].sum(),
                                             counts[:32].sum() - counts[[9, 10, 13]].sum()]]) / n
    return np.concatenate([np.log1p(1000 * shares), [
        np.log1p(len(words)), lengths.mean() if len(words) else 0, lengths.std() if len(words) else 0,
        len(np.unique(words)) / n_words, np.log1p(np.median(lines)),
        # Neighbouring words that occur together more than once.
        1 - len(np.unique(words[1:] ^ (words[:-1] >> np.uint64(1)))) / max(len(words) - 1, 1)]])


def _measured(texts: pa.Array) -> pa.Array:
    return pa.array([measure(data) for data in texts_as_bytes(texts)], pa.list_(pa.float64()))


def fit_quality(docs: DataFrame, labels: DataFrame, *, pairs: int = 20_000, penalty: float = 1e-3) -> QualityModel:
    """Learn from all ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1.

    Each good text is compared with a bad one and each bad text with a good one,
    in an order by a hash of their ids.  Few texts meet several others each, until
    there are ``pairs`` pairs.  Only measurements are shuffled, no texts.  Rows
    without id or label are left out.

    Without texts of both kinds there are no pairs; every text then gets the same
    score, on the side of the kind there is.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "quality")
    measured = F.arrow_udf(_measured, "array<double>")(F.col("text"))
    known = (docs.where(possibly_among(labels, "doc_id")(F.col("doc_id"))).select("doc_id", measured.alias("features"))
             .join(labels, "doc_id").select("quality", F.xxhash64("doc_id").alias("place"), "doc_id", "features").checkpoint())
    n, n_good = known.agg(F.count("*"), F.sum("quality")).first()
    if not n or n_good in (0, n):
        flat = np.zeros(N_FEATURES)
        return QualityModel(flat, flat + 1, flat, 0.0 if not n else -1.0 if n_good else 1.0)
    found = known.select(Summarizer.metrics("mean", "std").summary(array_to_vector("features"))).first()[0]
    centre, spread = found["mean"].toArray(), found["std"].toArray() + 1e-3

    weights = _fit_pairs(_pairs(known, n - n_good, n_good, pairs), spread, penalty)
    score = F.arrow_udf(lambda features: pa.array(((_matrix(features) - centre) / spread) @ weights), "double")
    scores = with_positions(known.select(score("features").alias("score")), "score")
    # Between the scores that part as many texts as are bad from the others.
    threshold = scores.where(F.col("position").isin(n - n_good - 1, n - n_good)).agg(F.avg("score")).first()[0]
    return QualityModel(centre, spread, weights, threshold)


def _pairs(known: DataFrame, n_bad: int, n_good: int, pairs: int) -> DataFrame:
    """The measurements of a ``better`` and a ``worse`` text in each row; every text is in one row at least."""
    placed = with_positions(known, "quality", "place", "doc_id", "features")  # bad texts come first
    fewer = placed.where("quality = 0").select(F.col("position").alias("at"), F.col("features").alias("worse"))
    more = placed.where("quality = 1").select((F.col("position") - n_bad).alias("at"), F.col("features").alias("better"))
    n_fewer, n_more = n_bad, n_good
    if n_fewer > n_more:
        fewer, more, n_fewer, n_more = more, fewer, n_more, n_fewer
    meetings = min(n_fewer, -(-pairs // n_more))
    more = more.withColumn("next", F.explode(F.sequence(F.lit(0), F.lit(meetings - 1))))
    return more.withColumn("at", (F.col("at") + F.col("next")) % n_fewer).join(fewer, "at").select("next", "at", "better", "worse")


def _fit_pairs(pairs: DataFrame, spread: np.ndarray, penalty: float) -> np.ndarray:
    """The weights under which the better texts most likely win."""

    def difference(one: pa.Array, other: pa.Array) -> pa.Array:
        return _lists(np.clip((_matrix(one) - _matrix(other)) / spread, -5, 5))

    # Half of the pairs are turned round, as a regression needs wins and losses.
    won = F.col("at") % 2 == 0
    differences = F.arrow_udf(difference, "array<double>")(
        F.when(won, F.col("better")).otherwise(F.col("worse")), F.when(won, F.col("worse")).otherwise(F.col("better")))
    rows = pairs.select(won.cast("double").alias("label"), array_to_vector(differences).alias("features"))
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=penalty).fit(rows)
    return model.coefficients.toArray()


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * N_FEATURES), pa.array(matrix.ravel()))


def quality_score(text: Column, model: QualityModel) -> Column:
    """How likely each whole text is good, from 0 to 1; null texts are scored as empty ones."""

    def score(texts: pa.Array) -> pa.Array:
        features = [measure(data) for data in texts_as_bytes(texts)]
        return pa.array(model.probability(np.stack(features)) if features else [], pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)  # else Spark may score a text more than once
