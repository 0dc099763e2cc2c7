"""Fingerprints depend on the text alone and tell an edited text from another."""

import random

from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import anchor_hashes, anchors, fingerprint, likeness


def test_anchors_are_the_closed_syncmers(spark):
    rng = random.Random(5)
    texts = [" ".join(f"wörd{rng.randrange(30)}" for _ in range(rng.choice([0, 1, 2, 3, 4, 60]))) for _ in range(60)]
    words = F.filter(F.split("text", " "), lambda word: word != "")
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(
        F.transform(words, lambda word: F.xxhash64(word)).alias("words"), anchors(F.col("text")).alias("anchors"),
        anchor_hashes(F.col("text")).alias("hashes"), fingerprint(anchor_hashes(F.col("text"))).alias("shown")).collect()
    for row in rows:
        found = [at for at in range(len(row.words) - 2) if min(row.words[at:at + 3]) in (row.words[at], row.words[at + 2])]
        assert [a.position for a in row.anchors] == (found if len(row.words) > 2 else [0] * bool(row.words))
        assert row.hashes == sorted({a.hash for a in row.anchors})
        assert row.shown == "".join(f"{h + 2**31:08X}" for h in row.hashes)


def test_likeness_estimates_the_share_of_common_anchors(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(10**6)}" for _ in range(4000)]
    pairs = [(" ".join(words), " ".join(words[:n])) for n in (4000, 3000, 2000, 1000, 0)]
    a, b = anchor_hashes(F.col("a")), anchor_hashes(F.col("b"))
    rows = spark.createDataFrame(pairs, "a string, b string").select(likeness(a, b).alias("like")).collect()
    assert rows[0].like == 1 and rows[4].like == 0
    assert all(abs(r.like - share) < 0.2 for r, share in zip(rows, (1, 0.75, 0.5, 0.25, 0)))


def test_a_passage_that_long_texts_share_is_found_with_its_places(spark):
    rng = random.Random(3)
    own = [[f"{side}{rng.randrange(10**9)}" for _ in range(20_000)] for side in "ab"]
    passage = [f"p{i}" for i in range(200)]
    texts = " ".join(own[0][:5000] + passage + own[0][5000:]), " ".join(own[1][:12_000] + passage + own[1][12_000:])
    a, b = anchors(F.col("a")), anchors(F.col("b"))
    row = spark.createDataFrame([texts], "a string, b string").select(a.alias("of_a"), b.alias("of_b"), likeness(a["hash"], b["hash"]).alias("like")).first()
    places = [{anchor.hash: anchor.position for anchor in side} for side in (row.of_a, row.of_b)]
    common = places[0].keys() & places[1].keys()
    assert len(common) > 90 and row.like > 0.003
    assert sum(places[1][c] - places[0][c] == 7000 for c in common) > 90


def test_odd_rows(odd):
    rows = odd("hash").select("doc_id", fingerprint(anchor_hashes(F.col("text"))).alias("shown")).collect()
    assert len({r.shown for r in rows if r.doc_id == 1}) == 1 and {r.shown for r in rows if r.doc_id in (2, 3, 4)} == {""}
    assert odd(rows=[]).select(anchors(F.col("text"))).count() == 0
