"""Group spelling variants: words that differ from a much more frequent one by a single letter.

A word is taken as a set of letters by their place.  One inserted, deleted or replaced
letter changes that set by two at most, and all in one stretch of the word.  So each
word is partitioned in PARTS stretches, and enumerates what is left without each one:
of two words that differ by one letter, at least one of these signatures is equal.
Words meet in an exact join of signatures, and their distance is then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 8
# Runs of Latin letters; x and division signs in the range count too.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
_BREAK = re.compile("[^A-Za-zÀ-ÿ]")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

# Texts are cut in slices of about this many characters, and counts passed on for so many distinct words.
SLICE_CHARS, HELD_WORDS = 1 << 20, 1 << 19


def count_words(docs: DataFrame, text: str = "text", *, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """The words of all whole texts in lower case (A-Z only), with ``n``, how often they occur.

    Leaves out words of fewer letters or occurrences.  Null and empty texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for data in batch.column(0).cast(pa.large_binary()):
                for part in _slices((data.as_py() or b"").translate(LOWER).decode()):
                    held.update(WORD.findall(part))
                if len(held) > HELD_WORDS:
                    yield _counted(held, least_letters)
                    held.clear()
        yield _counted(held, least_letters)

    return (docs.select(text).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _counted(words: Counter[str], least_letters: int) -> pa.RecordBatch:
    kept = [(word, n) for word, n in words.items() if len(word) >= least_letters]
    return pa.RecordBatch.from_arrays([pa.array([word for word, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())],
                                      ["word", "n"])


def _slices(text: str) -> Iterator[str]:
    """The text in slices that end between words."""
    start = 0
    while start < len(text):
        cut = _BREAK.search(text, start + SLICE_CHARS)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def spelling_variants(words: DataFrame, *, times: int = 2) -> DataFrame:
    """For each word of ``words`` (word, n; each word once), the form that it is probably a variant of.

    Two words are near if one inserted, deleted or replaced letter makes them
    equal.  A word's ``form`` is its most frequent near word, the smallest of
    several, if that occurs ``times`` as often; ``form_n`` is how often.  ``root``
    is where forms lead to in the end, and ``n_near`` the number of near words.
    Words without a form have null, and are their own root.  Null words are left
    out, and no words give no rows.
    """
    words = words.where("word is not null").select("word", "n").checkpoint()
    near = _near_words(words)
    both = near.select("a", "b").unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counts = words.select(F.col("word").alias("b"), F.col("n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("b").alias("word")))
    near = both.join(counts, "b").groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    form = F.when(-F.col("best.n") >= times * F.col("n"), F.col("best"))
    found = found.select("word", form["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         (-form["n"]).alias("form_n")).checkpoint()
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of words that differ by one letter, each once."""
    signed = words.select("word", F.explode(_signatures(F.col("word"))).alias("signature"))
    left, right = signed.alias("l"), signed.alias("r")
    near = (F.col("l.signature") == F.col("r.signature")) & (F.col("l.word") < F.col("r.word")) & (
        F.levenshtein("l.word", "r.word", 1) == 1)
    return left.join(right, near).select(F.col("l.word").alias("a"), F.col("r.word").alias("b")).distinct()


def _signatures(word: Column) -> Column:
    """A hash of what is left of a word without each of its parts, as the shorter and as the longer word of a pair.

    The shorter word's length decides where parts begin.  What comes before a part is
    counted from the start of the word, and what comes after it from the end.
    """
    def without_each_part(length: Column) -> Column:
        def without(part: Column) -> Column:
            start, end = F.floor(length * part / PARTS), F.floor(length * (part + 1) / PARTS)
            kept = F.xxhash64(length, part, F.left(word, start.cast("int")), F.right(word, (length - end).cast("int")))
            return F.when(end > start, kept)

        return F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), without)

    length = F.char_length(word)
    return F.array_compact(F.concat(without_each_part(length), without_each_part(length - 1)))


def _roots(forms: DataFrame) -> DataFrame:
    """Where each word's forms lead to, from (word, root) with the first form as the root.

    Every round doubles the steps taken.  A form is more frequent than its variant, so there are no circles.
    """
    forms = forms.checkpoint()
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = forms.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                            F.col("further").isNotNull().alias("moved")).checkpoint()
        forms = further.select("word", "root")
        if further.where("moved").isEmpty():
            return forms
