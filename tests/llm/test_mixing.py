"""The mix follows the targets, and seats go to the highest quotients."""

from tallyhouse.llm.mixing import apportion, mix_sources


def test_seats_go_to_the_highest_quotient_one_by_one(spark):
    votes = [5.0, 3.0, 3.0, 1.0, 100.0, 40.0, 0.0]
    for seats in (0, 1, 2, 37, 500):
        won = [0] * len(votes)
        for _ in range(seats):
            won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
        parties = spark.createDataFrame([(i, v, seats) for i, v in enumerate(votes)], "party int, votes double, seats int")
        rows = apportion(parties, [], "party", "votes", "seats", "won").collect()
        assert [r.won for r in sorted(rows, key=lambda r: r.party)] == won


def test_targets_stop_at_three_times_the_source(spark):
    docs = [(i, "word " * 50, s) for i, s in enumerate(["a"] * 2 + ["b"] * 30 + ["c"] * 30 + [None] * 10)]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, source string")
    rows = mix_sources(docs, shard_words=400).collect()
    targets = {r.source: r.target for r in rows}
    # a (5) is held at 300 of 3600 words; the rest is split 2 : 1 : 5, of which null can give 1500.
    assert targets == {"a": 300, None: 1500, "b": 1200, "c": 600}
    for source, target in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 10
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    assert sorted(rows, key=str) == sorted(mix_sources(docs.repartition(5), shard_words=400).collect(), key=str)


def test_odd_rows(odd):
    rows = mix_sources(odd("taken", "extra")).collect()
    assert len(rows) == 9 and "text" not in rows[0] and rows[0].extra == "input"
    assert {r.doc_id: r["size"] for r in rows} == {1: 14, 2: 0, 3: 0, 4: 0, 5: 2, None: 4, 6: 60_000, 7: 5}
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    assert mix_sources(odd(rows=[])).count() == 0
    assert [r.taken for r in mix_sources(odd(rows=[(1, None, "a")])).collect()] == [0]
