"""Each stage of the corpus pipeline takes effect, and clean documents come through."""

import random

import pytest

import corpus_pipeline


def test_stages_drop_and_cut_what_they_should(spark, scratch):
    rng = random.Random(3)
    words = lambda n: " ".join(f"{rng.choice('bdfg')}{rng.choice('aeiou')}{rng.randrange(5000)}" for _ in range(n))
    docs = {i: words(80) for i in range(100)}
    # Made-up word "grobnak" stands in for an insult.
    toxic = set(range(100, 160))
    docs |= {i: words(40) + " grobnak " + words(40) for i in toxic}
    docs |= {200: docs[0], 201: docs[1].replace(" ", "  ", 1) + " more"}
    passage, item = words(60), words(20)
    docs |= {300: words(50) + " " + passage + " " + words(50), 301: words(30) + " " + passage + " " + words(70)}
    docs |= {400: words(30) + " " + item + " " + words(30), 500: None, 501: words(3)}
    rows = [(i, text, "en", "ab"[i % 2], len(text or "")) for i, text in docs.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(160) if i % 10]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left, columns = {}, ["doc_id", "text", "lang", "source", "n_chars"]
    current = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, current, scratch).write.parquet(f"{scratch}/{name}")
        current = spark.read.parquet(f"{scratch}/{name}")
        left[name] = {r.doc_id: r for r in current.collect()}
        assert current.columns[:5] == columns

    everything = set(docs)
    clean = everything - toxic
    assert len(left["toxicity"].keys() & toxic) <= 2 and len(clean - left["toxicity"].keys()) <= 2
    kept = left["near duplicates"].keys()
    assert kept == left["toxicity"].keys() - {200, 201}
    cut = left["repeated passages"]
    assert cut.keys() == kept
    assert passage[5:-5] not in cut[300].text and cut[300].n_chars == len(cut[300].text) < len(docs[300]) - 190
    assert cut[0].text == docs[0] and cut[500].text == ""
    assert left["benchmark contamination"].keys() == kept - {400}
    mixed = left["source mix"]
    assert mixed.keys() <= kept and all(r.taken > 0 for r in mixed.values()) and 500 not in mixed


@pytest.mark.parametrize("n", [0, 9])
def test_stages_take_odd_rows(spark, odd, scratch, n):
    docs = odd("lang", "id", "n_words", "size", "n_bytes", "text_hash", "target").limit(n).selectExpr("*", "char_length(text) as n_chars")
    spark.createDataFrame([(1, 1, 0), (7, 0, 1)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", "an item")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/docs")
    docs, kept = spark.read.parquet(f"{scratch}/docs"), {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, scratch).collect()
        kept[name] = len(found)
        assert all(r.n_words == r.id == r.n_bytes == "input" for r in found)
    # Both copies of document 1 have 14 words, the two empty texts and the blank one have none.
    assert kept["benchmark contamination"] == n
    assert kept["near duplicates"] == (7 if n else 0)
    assert kept["source mix"] <= (6 if n else 0)
