"""Benchmark passages are found exactly where a plain search finds them."""

import random
import re

import pytest

from tallyhouse.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_plain_search(docs, items, window=13):
    windows = {}
    for item, text in items:
        own = words(text)
        length = min(window, len(own))
        for k in range(len(own) - length + 1 if own else 0):
            windows.setdefault(tuple(own[k:k + length]), set()).add(str(item))
    found = []
    for doc, text in docs:
        own, hit, ids = words(text), set(), set()
        for length in {len(w) for w in windows}:
            for k in range(len(own) - length + 1):
                if tuple(own[k:k + length]) in windows:
                    hit.update(range(k, k + length))
                    ids |= windows[tuple(own[k:k + length])]
        found.append((doc, len(own), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(own)))
    return sorted(found)


@pytest.mark.parametrize("block_words", [2_000_000, 60])
def test_equals_a_plain_search(spark, block_words):
    rng = random.Random(4)
    vocabulary = ["the", "Of", "ça", "über", "x1", "a", "be", "not"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([0, 2, 13, 14, 30]))) for i in range(12)] + [(12, None), (13, "...")]
    docs = [(i, f"{text(60)}. {(rng.choice(items)[1] or '') if i % 2 else ''} {text(rng.choice([0, 400]))}") for i in range(40)]
    got = find_contamination(spark.createDataFrame(docs, "doc_id bigint, text string"),
                             spark.createDataFrame(items, "item_id bigint, text string"), block_words=block_words)
    rows = [(r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got.collect()]
    assert sorted(rows) == by_plain_search(docs, items)


def test_odd_rows(spark, odd):
    items = spark.createDataFrame([(None, "SIX seven eight"), ("b", "no id at all"), ("c", None)], "item_id string, text string")
    rows = find_contamination(odd("n_words", "Contaminated"), items).collect()
    found = [(r.doc_id, r.n_words, r.n_hit, r.item_ids, r.hit_spans) for r in rows if r.doc_id != 6]
    assert sum(r.doc_id == 6 for r in rows) == 1
    assert found.count((1, 14, 3, [""], [(5, 8)])) == 2
    assert (None, 4, 4, ["b"], [(0, 4)]) in found
    assert all(f[1:3] == (0, 0) for f in found if f[0] in (2, 3, 4, 5))
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert not any(r.contaminated for r in find_contamination(odd(), nothing).collect())
    assert find_contamination(odd(rows=[]), items).count() == 0
