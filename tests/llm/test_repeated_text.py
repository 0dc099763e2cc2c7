"""Repeated strings of 200 bytes are cut out wherever a plain search finds them."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import repeated_text
from tallyhouse.llm.repeated_text import remove_repeats
from tallyhouse.llm.suffix_array import permuted_common_prefixes, suffix_array


def by_plain_search(texts):
    counts = {}
    for data in texts:
        for k in range(len(data) - 199):
            counts[data[k:k + 200]] = counts.get(data[k:k + 200], 0) + 1
    kept = []
    for data in texts:
        cut = np.zeros(len(data), bool)
        for k in range(len(data) - 199):
            if counts[data[k:k + 200]] > 1:
                cut[k:k + 200] = True
        kept.append((len(data), int(cut.sum()), int((np.diff(cut.astype(int), prepend=0) == 1).sum()),
                     np.frombuffer(data, np.uint8)[~cut].tobytes()))
    return kept


@pytest.mark.parametrize("shard_segments, bucket_strings", [(2000, 1 << 20), (1, 1 << 20), (1, 200)])
def test_equals_a_plain_search(spark, monkeypatch, shard_segments, bucket_strings):
    monkeypatch.setattr(repeated_text, "SHARD_SEGMENTS", shard_segments)
    monkeypatch.setattr(repeated_text, "BUCKET_STRINGS", bucket_strings)
    rng = random.Random(9)
    piece = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [piece(n) for n in (150, 199, 200, 201, 350, 900)]
    texts = [piece(rng.randrange(300)) + rng.choice(shared) + piece(rng.randrange(300)) + rng.choice(shared) for _ in range(60)]
    # A repeated phrase overlaps itself.
    texts += ["ab" * 300, "x" * 199, "y" * 200, "z" * 201, texts[0], texts[0], "", shared[5][:250] + shared[5][300:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = sorted(remove_repeats(docs).collect(), key=lambda r: r.doc_id)
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == by_plain_search([t.encode() for t in texts])


def test_a_crowded_piece_takes_a_row_for_each_segment_not_for_each_string(spark):
    cuts = [(1, k, 1, 3000, bytes([k]) * 100 + b"shared" * 30) for k in range(40)]
    dealt = repeated_text._dealt_strings(spark.createDataFrame(
        cuts, "piece bigint, content bigint, places bigint, segments bigint, bytes binary")).collect()
    assert sorted(r.content for r in dealt) == list(range(40))
    assert all(list(r["at"]) == list(range(81)) and len(r.hashes) == 81 for r in dealt)


def test_repeated_strings_leave_a_shard_as_runs_not_one_by_one():
    rng = np.random.default_rng(2)
    some, other = rng.bytes(320), rng.bytes(250)
    cuts = [some + rng.bytes(40), rng.bytes(30) + some, other, rng.bytes(220)]
    found = repeated_text._sort_shard(pa.table({
        "piece": [1, 1, 2, 2], "content": [1, 2, 3, 4], "places": [1, 1, 2, 1], "bytes": pa.array(cuts, pa.binary())}))
    assert found["runs"].to_pylist() == [[{"start": 0, "end": 320}], [{"start": 30, "end": 350}], [{"start": 0, "end": 250}], []]


def test_spans_are_joined_within_their_row_only():
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    rows = [[(0, 9), (2, 5), (9, 12), (13, 14)], None, [], [(0, 3)], [(1, 2), (3, 4)]]
    joined = repeated_text._merged(pa.array([None if r is None else [{"start": a, "end": b} for a, b in r] for r in rows], pa.list_(span)))
    assert [[(x["start"], x["end"]) for x in r] for r in joined.to_pylist()] == [[(0, 12), (13, 14)], [], [], [(0, 3)], [(1, 2), (3, 4)]]
    assert repeated_text._merged(pa.array([], pa.list_(span))).to_pylist() == []


@pytest.mark.parametrize("largest", [255, 256, 70000])
def test_suffixes_of_long_repeats_are_sorted(largest):
    rng = np.random.default_rng(3)
    part = rng.choice([1, 2, largest], 90)
    text = np.concatenate([part, [0], part[7:], [0], part, part, [largest] * 40, [0]])
    assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    for _ in range(400):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(0, 40))
        array = suffix_array(text).tolist()
        assert array == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        if len(text):
            shared = permuted_common_prefixes(text, np.array(array))
            for a, b in zip(array, array[1:]):
                n = next((k for k in range(len(text) - max(a, b)) if text[a + k] != text[b + k] or not text[b + k]), len(text) - max(a, b))
                assert shared[b] == n


def test_odd_rows(odd):
    rows = remove_repeats(odd("kept", "extra")).collect()
    assert len(rows) == 9 and rows[0].extra == "input"
    assert {r.doc_id: r.n_bytes for r in rows if r.doc_id != 6} == {1: 80, 2: 0, 3: 0, 4: 4, 5: 7, None: 12, 7: 20}
    assert all(r.n_removed == 0 for r in rows if r.doc_id != 6)
    assert remove_repeats(odd(rows=[])).count() == 0
