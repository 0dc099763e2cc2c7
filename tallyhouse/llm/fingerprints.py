"""Document fingerprints from closed syncmers, in SQL functions only.

A run of k words is a closed syncmer if the word with the least hash stands at
one of its ends.  That depends on the run alone, not on what surrounds it, so an
edit only changes the anchors that it touches, and the same passage gives the
same anchors in any document.  The likeness of two texts is computed from all their
anchors, and so is its fingerprint, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def anchors(text: Column) -> Column:
    """All closed syncmers of three words in a text, in text order: their ``hash`` and ``position``, the number of words before.

    Words are runs without white space.  A text of one or two words has one
    anchor, the hash of all its words; one without words, or null, has none.
    """
    def placed(hashed: Column, at: Column) -> Column:
        return F.struct(hashed.alias("hash"), at.alias("position"))

    def syncmers(words: Column) -> Column:
        def anchor(first: Column, at: Column) -> Column:
            middle, last = F.get(words, at + 1), F.get(words, at + 2)
            return F.when(F.least(first, last) <= middle, placed(F.hash(first, middle, last), at))

        # The last two words begin no run: their middle or last word is null, and so is the condition.
        runs = F.array_compact(F.transform(words, lambda first, at: F.when(at + 2 < F.size(words), anchor(first, at))))
        return F.when(F.size(words) > 2, runs).when(F.size(words) > 0, F.array(placed(F.hash(words), F.lit(0)))).otherwise(F.slice(runs, 1, 0))

    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda word: word != "")
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return _let(hashes, syncmers)


def anchor_hashes(text: Column) -> Column:
    """The different hashes of a text's anchors, ascending."""
    return F.array_sort(F.array_distinct(anchors(text)["hash"]))


def fingerprint(hashes: Column) -> Column:
    """Anchor hashes as one string: eight hexadecimal digits each."""
    return F.array_join(F.transform(hashes, lambda a: F.lpad(F.hex(a.cast("bigint") + 2**31), 8, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """The Jaccard similarity of the anchor hashes of two texts, from 0 to 1; two texts without any are alike."""
    def share(both: Column) -> Column:
        n = F.size(left) + F.size(right) - both
        return F.when(n == 0, 1.0).otherwise(both / n)

    return _let(F.size(F.array_intersect(left, right)), share)
