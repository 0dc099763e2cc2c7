"""Toxicity scores from subword embeddings and a linear softmax, trained together.

A word is the bag of its character n-grams, so a misspelling that training never
saw still shares most of its vectors with words that it did see.  The vectors of
a phrase's words are averaged and go through a linear softmax.  A few toxic words
in a long text would vanish in an average over the whole, so every phrase is
scored, and a document is as toxic as its worst phrase, in training too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import mix

N_GRAMS = (3, 4, 5)
BUCKETS = 1 << 18
PHRASE_WORDS = 2
# Texts are scored in slices of about this many characters, which bounds the memory of a long text.
SLICE_CHARS = 1 << 18
# In training, n-grams are handled for this many words at a time, which bounds the memory of a large vocabulary.
BLOCK_WORDS = 20_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class ToxicityModel:
    """``vectors``: one for each n-gram bucket; ``weights``: class by dimension; ``bias``: by class (clean, toxic)."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def bucket_scores(self) -> np.ndarray:
        """What each n-gram adds to the log odds of toxic, before averaging."""
        return self.vectors @ (self.weights[1] - self.weights[0])


def _characters(text: str) -> np.ndarray:
    """Code points in lower case, with a 0 before, after and in place of anything but letters and digits."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    sign = (codes < 48) | ((codes > 57) & (codes < 97)) | ((codes > 122) & (codes < 192))
    return np.where(sign, np.uint32(0), codes)


def _subwords(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts and ends, and at each character the buckets of the n-grams from there on, -1 where there is none.

    An n-gram may begin before the first letter of its word and end after the
    last, which tells a prefix from an ending.
    """
    inside = codes > 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    buckets = np.full((len(N_GRAMS), len(codes)), -1, np.int32)
    h, whole = codes.astype(np.uint64), np.ones(len(codes), bool)
    for n in range(2, max(N_GRAMS) + 1):
        # All but the first and last character must be letters.
        h = h[:-1] * _BASE + codes[n - 1:]
        whole = whole[:-1] & inside[n - 2:-1] if n > 2 else whole[:-1]
        if n in N_GRAMS:
            bucket = (mix(h + np.uint64(n)) & np.uint64(BUCKETS - 1)).astype(np.int32)
            buckets[N_GRAMS.index(n), :len(h)] = np.where(whole, bucket, -1)
    return edges[::2], edges[1::2], buckets


def _slices(text: str) -> Iterator[str]:
    """The text in pieces of about SLICE_CHARS characters, cut at white space where there is any."""
    start = 0
    while start < len(text):
        end = start + SLICE_CHARS
        if end < len(text):
            end = max(text.rfind(" ", start, end), text.rfind("\n", start, end)) + 1 or end
            end = end if end > start else start + SLICE_CHARS
        yield text[start:end]
        start = end


def _phrase_means(words: np.ndarray) -> np.ndarray:
    """Means over each run of PHRASE_WORDS words, half overlapping; one mean if there are fewer words."""
    if not len(words):
        return np.zeros(0)
    sums = np.concatenate([[0.0], np.cumsum(words, dtype=np.float64)])
    starts = _phrase_starts(len(words))
    ends = np.minimum(starts + PHRASE_WORDS, len(words))
    return (sums[ends] - sums[starts]) / PHRASE_WORDS


def _phrase_starts(n_words: int) -> np.ndarray:
    return np.arange(0, max(n_words - PHRASE_WORDS // 2, 1), PHRASE_WORDS // 2)


def _word_scores(text: str, bucket_scores: np.ndarray) -> np.ndarray:
    """The mean n-gram score of each word."""
    starts, ends, buckets = _subwords(_characters(text))
    known = buckets >= 0
    scores = np.where(known, bucket_scores[buckets], 0).sum(0)
    total = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    count = np.concatenate([[0], np.cumsum(known.sum(0))])
    return (total[ends] - total[starts - 1]) / np.maximum(count[ends] - count[starts - 1], 1)


def train(texts: Iterable[str], toxic: np.ndarray, *, dimensions: int = 8, steps: int = 100, rate: float = 50,
          decay: float = 0.01, seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax together by gradient descent with momentum on the worst phrase of each text.

    Clean texts weigh more than toxic ones, as wrongly dropping text is worse
    than keeping some.  ``decay`` shrinks the vectors, which keeps n-grams seen
    by chance in a few toxic texts from counting.  Without texts of both classes, every text
    scores the share of toxic ones (a half if there is none at all).

    Texts are read once, one by one, and only the numbers of their words are kept.
    """
    rng = np.random.default_rng(seed)
    model = ToxicityModel(rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32),
                          rng.normal(0, 0.5, (2, dimensions)), np.zeros(2))
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        share = min(max(toxic.mean() if len(toxic) else 0.5, 1e-3), 1 - 1e-3)
        return ToxicityModel(model.vectors * 0, model.weights, np.log([1 - share, share]))
    blocks, tokens = _vocabulary(texts)
    n_words = sum(len(n) for _, n in blocks)

    target = toxic.astype(float)
    importance = np.where(toxic, 0.3 / toxic.sum(), 0.7 / (~toxic).sum())
    speeds: dict[str, np.ndarray] = {}
    for _ in range(steps):
        scores = model.bucket_scores()
        of_word = np.concatenate([np.zeros(0), *(np.add.reduceat(scores[buckets], np.cumsum(n) - n) / n for buckets, n in blocks)])
        error, share = np.zeros(len(tokens)), np.zeros(n_words)
        for i, text in enumerate(tokens):
            means = _phrase_means(of_word[text])
            worst = int(means.argmax()) if len(means) else 0
            odds = (means[worst] if len(means) else 0.0) + model.bias[1] - model.bias[0]
            error[i] = importance[i] * (1 / (1 + np.exp(-odds)) - target[i])
            start = worst * (PHRASE_WORDS // 2)
            np.add.at(share, text[start:start + PHRASE_WORDS], error[i] / PHRASE_WORDS)
        of_bucket = _bucket_shares(blocks, share)
        difference = model.weights[1] - model.weights[0]
        of_weights = of_bucket @ model.vectors
        of_vectors = np.empty_like(model.vectors)
        np.multiply(of_bucket[:, None], difference, out=of_vectors, casting="same_kind")
        gradients = {"vectors": of_vectors,
                     "weights": np.stack([-of_weights, of_weights]), "bias": np.array([-error.sum(), error.sum()])}
        for name, gradient in gradients.items():
            value = getattr(model, name)
            speed = speeds.setdefault(name, np.zeros_like(gradient))
            speed *= 0.9
            speed -= rate * (1 if name == "vectors" else 0.01) * gradient
            value += speed
        model.vectors *= 1 - decay
    seen = np.zeros(BUCKETS, bool)
    for buckets, _ in blocks:
        seen[buckets] = True
    model.vectors[~seen] = 0  # n-grams never seen say nothing
    return model


def _bucket_shares(blocks: list[tuple[np.ndarray, np.ndarray]], share: np.ndarray) -> np.ndarray:
    """What falls to each n-gram bucket when each word's share is split among its n-grams."""
    of_bucket, start = np.zeros(BUCKETS), 0
    for buckets, n in blocks:
        own = share[start:start + len(n)]
        start += len(n)
        counted = np.repeat(own != 0, n)  # the few words of worst phrases
        np.add.at(of_bucket, buckets[counted], np.repeat(own / n, n)[counted])
    return of_bucket


def _word_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of the first word, of the second, and so on, and how many each has."""
    starts, ends, buckets = _subwords(_characters(" ".join(words)))
    known = buckets >= 0
    counts = np.concatenate([[0], np.cumsum(known.sum(0))])
    return buckets.T[known.T], counts[ends] - counts[starts - 1]


def _vocabulary(texts: Iterable[str]) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[np.ndarray]]:
    """The n-grams of all distinct words, in blocks, and each text as the numbers of its words."""
    numbers: dict[str, int] = {}
    tokens = []
    for text in texts:
        words = _characters(text).tobytes().decode("utf-32-le").split("\0")
        tokens.append(np.array([numbers.setdefault(w, len(numbers)) for w in words if w], np.int32))
    words = iter(numbers)
    return [_word_buckets(block) for block in iter(lambda: list(islice(words, BLOCK_WORDS)), [])], tokens


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, per_class: int = 2500, longest: int = 20_000) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    Takes at most ``per_class`` labelled rows of each class, picked by a hash of
    their id, without texts of over ``longest`` characters, so the driver holds
    a bounded sample.  Rows without an id, a label or a text are left out.
    """
    labels = labels.where("doc_id is not null").select("doc_id", "toxic")
    picked = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    sample = (docs.select("doc_id", "text").join(picked[0].unionByName(picked[1]), "doc_id")
              .where(F.length("text") <= longest).toArrow())
    order = pc.sort_indices(sample, [(name, "ascending") for name in ("doc_id", "toxic", "text")]).to_pylist()
    toxic = sample["toxic"].to_numpy()[order] == 1
    return train((sample["text"][at].as_py() for at in order), toxic)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """How likely each whole text is toxic, from 0 to 1.

    Null, empty and wordless texts get the score of a phrase that says nothing.
    """
    bucket_scores, bias = model.bucket_scores().astype(np.float32), float(model.bias[1] - model.bias[0])

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        odds = [_worst_phrase(text.as_py() or "", bucket_scores) + bias for text in texts]
        return pa.array(1 / (1 + np.exp(-np.array(odds, float))))

    return score.asNondeterministic()(text)  # else Spark may run it once for each use of its result


def _worst_phrase(text: str, bucket_scores: np.ndarray) -> float:
    parts = [_word_scores(part, bucket_scores) for part in _slices(text)]
    means = _phrase_means(np.concatenate(parts)) if parts else np.zeros(0)
    return float(means.max()) if len(means) else 0.0
