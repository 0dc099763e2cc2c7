"""Copies and near copies share a group; other texts stay apart."""

import random
import tracemalloc

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.near_duplicates import BUCKETS, near_duplicates, shingle_rarity, without_near_duplicates


def text(rng, n=200):
    return [f"{rng.choice('bcdfg')}{rng.randrange(10_000)}" for _ in range(n)]


def test_groups_are_the_similar_texts(spark):
    rng = random.Random(2)
    docs, expected = [], {}
    for group in range(25):
        base, first = text(rng), len(docs)
        for copy in range(40 if group == 0 else group % 4 + 1):
            edited = list(base)
            if copy:
                # One changed word changes 5 of 196 shingles.
                edited[rng.randrange(200)] = "changed"
            docs.append((len(docs), " ".join(edited)))
            expected[len(docs) - 1] = first
    # Half the words in common is far from enough.
    docs.append((len(docs), " ".join(docs[0][1].split()[:100] + text(rng, 100))))
    expected[len(docs) - 1] = len(docs) - 1
    rows = near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == expected
    assert {r.class_size for r in rows if r.class_id == 0} == {40}


def test_near_copies_in_a_large_family_of_similar_texts(spark):
    rng = random.Random(4)
    template, docs, expected = text(rng, 300), [], {}
    for member in range(600):
        # Members have 296 of 374 shingles in common, a similarity just under 0.8; the pairs among them have 304 of 366.
        common, first = text(rng, 8), len(docs)
        for _ in range(2 if member < 60 else 1):
            docs.append((len(docs), " ".join(template + common + text(rng, 31))))
            expected[len(docs) - 1] = first
    rows = near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == expected


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i + 1, i) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in rows} == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 140)}
    assert len(rows) == 91


def test_odd_rows(odd):
    rows = near_duplicates(odd("text_hash", "extra")).collect()
    assert len(rows) == 9 and rows[0].extra == "input"
    groups = {r.doc_id: r.class_id for r in rows}
    # Null counts as empty, so 2 and 3 are copies.
    assert groups == {1: 1, 2: 2, 3: 2, 4: 4, 5: 5, None: None, 6: 6, 7: 7}
    assert near_duplicates(odd(rows=[])).count() == 0


def test_one_row_of_each_group_stays(odd):
    rows = without_near_duplicates(odd("extra")).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "2", "4", "5", "6", "7", "None"]
    assert rows[0].asDict().keys() == {"doc_id", "text", "source", "extra"}


def test_counting_shingles_takes_little_memory(spark):
    """Hundreds of thousands of different shingles, from made-up words."""
    texts = spark.range(2000).selectExpr("array_join(transform(sequence(1, 200), x -> concat(id, 'w', x)), ' ') as text")
    tracemalloc.start()
    try:
        rarity = shingle_rarity(texts)
        assert tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()
    assert len(rarity) == BUCKETS and (rarity > 0.8).all()
