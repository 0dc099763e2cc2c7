"""Variants equal those found by comparing all words with each other."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.llm.spelling import _roots, count_words, spelling_variants


def near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_equals_comparing_all_words(spark):
    rng = random.Random(6)
    words = {"aaaaa", "aaaaaa", "aaaaaaa", "Ñandú"[1:] + "ÿÿ", "Ñandú"[1:] + "ÿ×"}
    for _ in range(80):
        word = "".join(rng.choice("abÉüÿ") for _ in range(rng.choice([5, 6, 7, 8, 9, 12, 17, 40])))
        for _ in range(6):
            words.add(word)
            at, kind = rng.randrange(len(word) + 1), rng.randrange(3)
            word = word[:at] + (rng.choice("abÉüÿ") if kind else "") + word[at + (kind != 1):]
    n = {word: rng.choice([3, 3, 4, 7, 20, 100, 1000]) for word in words}
    expected = {}
    for word in words:
        others = [other for other in words if near(word, other)]
        best = min(others, key=lambda other: (-n[other], other), default=None)
        form = best if best and n[best] >= 2 * n[word] else None
        expected[word] = (form, n[word], len(others), n.get(form))
    rows = spelling_variants(spark.createDataFrame(list(n.items()), "word string, n bigint")).collect()
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in rows} == expected and len(rows) == len(words)
    for row in rows:
        root = row.word
        while expected[root][0]:
            root = expected[root][0]
        assert row.root == root
    assert sum(form is not None for form, *_ in expected.values()) > 100


def test_roots_of_a_long_chain(spark):
    forms = [(f"w{i}", f"w{i + 1}") for i in range(37)] + [("x", "y")]
    rows = _roots(spark.createDataFrame(forms, "word string, root string")).collect()
    assert {r.word: r.root for r in rows} == {f"w{i}": "w37" for i in range(37)} | {"x": "y"}


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["House", "HOUSE", "ÉTÉ", "étéÀ", "don't", "a1b", "w×÷z", "漢字", "xy"]) + rng.choice(" ,\n-_")
                     for _ in range(500)) for _ in range(20)]
    plain = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = Counter()
    for text in texts:
        letters = "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in text)
        expected.update(letters.translate(plain).split(" "))
    docs = spark.createDataFrame([(text,) for text in [*texts, None, ""]], "text string")
    rows = count_words(docs, least_letters=3, least_count=2).collect()
    assert {r.word: r.n for r in rows} == {w: n for w, n in expected.items() if len(w) >= 3 and n > 1}


def test_odd_rows(odd):
    words = count_words(odd("word", "n"), least_letters=3, least_count=2)
    rows = {r.word: r for r in spelling_variants(words).collect()}
    assert rows["one"].n == 2 and rows["fourteen"].form is None and rows["fourteen"].root == "fourteen"
    assert spelling_variants(words.where(F.lit(False))).count() == 0
