"""Offset checks against brute force on small made-up record and commit tables."""

import random
from datetime import datetime, timedelta, timezone

from tallyhouse.operators.offsets import consumer_lag, offset_gaps, offset_regressions


def brute_gaps(offsets_by_partition):
    out = set()
    for part, offs in offsets_by_partition.items():
        present = sorted(set(offs))
        for a, b in zip(present, present[1:]):
            if b > a + 1:
                out.add(("orders", part, a + 1, b - 1, b - a - 1))
    return out


def test_offset_gaps_match_brute_force_across_blocks(spark):
    rng = random.Random(7)
    by_part = {p: [o for o in range(0, 400) if rng.random() < 0.6] for p in range(3)}
    by_part[1] += by_part[1][:5]  # repeated records
    rows = [("orders", p, o) for p, offs in by_part.items() for o in offs]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    for block in (7, 64, 1 << 20):
        got = {tuple(r) for r in offset_gaps(df, block=block).collect()}
        assert got == brute_gaps(by_part)


def test_offset_regressions_match_brute_force_across_days(spark):
    rng = random.Random(3)
    base = datetime(2024, 6, 1, tzinfo=timezone.utc)
    rows = []
    for g in ("a", "b"):
        for i in range(60):
            at = base + timedelta(hours=rng.randrange(0, 96))
            rows.append((g, "orders", 0, rng.randrange(0, 50), at))
    rows += rows[:4]  # commits logged twice
    df = spark.createDataFrame(rows, "group_id string, topic string, partition int, "
                                     "committed_offset bigint, committed_at timestamp")
    expected = set()
    for g in ("a", "b"):
        seq = sorted({(r[4], r[3]) for r in rows if r[0] == g})
        best = None
        for at, off in seq:
            if best is not None and off < best:
                expected.add((g, off, best))
            best = off if best is None else max(best, off)
    got = {(r.group_id, r.committed_offset, r.previous_max) for r in offset_regressions(df).collect()}
    assert got == expected


def test_consumer_lag_takes_latest_commit_larger_offset_on_ties(spark):
    t = datetime(2024, 6, 1, tzinfo=timezone.utc)
    commits = spark.createDataFrame([
        ("g", "orders", 0, 10, t), ("g", "orders", 0, 12, t), ("g", "orders", 0, 30, t - timedelta(hours=1)),
        ("g", "orders", 9, 5, t),
    ], "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp")
    messages = spark.createDataFrame([("orders", 0, 40), ("orders", 0, 41)],
                                     "topic string, partition int, offset bigint")
    got = {(r.partition, r.committed, r.end_offset, r.lag) for r in consumer_lag(commits, messages).collect()}
    assert got == {(0, 12, 42, 30), (9, 5, None, None)}
