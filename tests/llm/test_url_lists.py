"""Captures are judged by the list of their day."""

from tallyhouse.llm.url_lists import judge_captures

ENTRIES = [("bad.org", "block", "2024-01-10"), ("bad.org", "remove", "2024-02-01"), ("bad.org", "block", "2024-03-01"),
           ("Bad.org/good/", "allow", "2024-01-20"), ("x.bad.org", "allow", "2024-01-15"), ("twice.org", "allow", "2024-01-01"),
           ("twice.org", "block", "2024-01-01"), (None, "block", "2024-01-01"), ("no-date.org", "block", None)]


def judged(spark, captures, entries=ENTRIES):
    captures = spark.createDataFrame(captures, "url string, fetched_at string").selectExpr("url", "cast(fetched_at as timestamp) fetched_at", "1 blocked")
    entries = spark.createDataFrame(entries, "entry string, action string, since string").selectExpr("entry", "action", "cast(since as date) since")
    return [(r.blocked, r.list_entry) for r in judge_captures(captures.coalesce(1), entries).orderBy("fetched_at", "url").collect()]


def test_the_entry_of_the_day_decides(spark):
    cases = [("http://bad.org/a", "2024-01-09 23:59:59", False, None), ("http://bad.org/a", "2024-01-10 00:00:00", True, "bad.org"),
             ("https://u@www.BAD.org:80/good", "2024-01-19 01:00:00", True, "bad.org"),
             ("https://www.bad.org/good/x?y=/z", "2024-01-20 01:00:00", False, "bad.org/good"),
             ("http://bad.org/goodness", "2024-01-21 01:00:00", True, "bad.org"), ("http://x.bad.org", "2024-01-22 01:00:00", False, "x.bad.org"),
             ("http://notbad.org/", "2024-01-23 01:00:00", False, None), ("http://bad.org/", "2024-02-10 01:00:00", False, None),
             ("http://bad.org/", "2024-03-10 01:00:00", True, "bad.org"), ("http://twice.org/", "2024-03-11 01:00:00", True, "twice.org"),
             ("http://no-date.org/", "2024-03-12 01:00:00", False, None)]
    assert judged(spark, [c[:2] for c in cases]) == [c[2:] for c in cases]


def test_odd_rows(spark):
    odd = [(None, "2024-01-12"), ("", "2024-01-12"), ("http://bad.org", None), ("no url", "2024-01-12"), ("http://bad.org", "2024-01-12"), ("http://bad.org", "2024-01-12")]
    assert sorted(judged(spark, odd), key=str) == [(False, None)] * 4 + [(True, "bad.org")] * 2
    assert judged(spark, odd, []) == [(False, None)] * 6
    assert judged(spark, []) == []
