import datetime as dt

from pingworks.llm.url_filter import judge_captures, validity

# Made-up list changes and captures.
CHANGES = [("spam", "Bad.example", "add", 1), ("spam", "bad.example", "remove", 5), ("spam", "bad.example", "add", 9),
           ("ads", "x.bad.example", "add", 3), ("ads", "gone.example", "add", 4), ("ads", "gone.example", "remove", 4),
           ("ads", None, "add", 1), ("spam", "example.org", "add", 2), ("spam", "example.org", "add", 2)]


def _day(n):
    return None if n is None else dt.datetime(2024, 1, n)


def _changes(spark, rows=CHANGES):
    return spark.createDataFrame([(a, b, c, _day(d)) for a, b, c, d in rows], "list string, domain string, action string, changed_at timestamp_ntz")


def test_every_capture_is_judged_as_of_its_time(spark):
    cases = [("http://x.bad.example/a", 2, "spam"), ("https://u:p@X.BAD.example.:8080/a?b", 3, "ads,spam"), ("http://x.bad.example", 5, "ads"),
             ("http://bad.example/", 9, "spam"), ("http://notbad.example/", 9, ""), ("http://gone.example", 6, ""), ("//example.org#x", 2, "spam"),
             ("http://example.org", 1, ""), ("http://bad.example", None, ""), ("no host", 9, ""), (None, 9, ""), ("http:///x", 9, "")]
    cases += [("http://bad.example/hot", 1 + i % 9, "spam" if i % 9 < 4 or i % 9 == 8 else "") for i in range(90)]
    captures = spark.createDataFrame([(i, u, _day(d), "x") for i, (u, d, _) in enumerate(cases)],
                                     "page_id long, url string, fetched_at timestamp_ntz, domain string")
    rows = judge_captures(captures, _changes(spark)).collect()
    assert len(rows) == len(cases)
    for r in rows:
        assert ",".join(r.lists) == cases[r.id][2] and r.blocked == bool(cases[r.id][2]), cases[r.id]


def test_intervals_and_empty_tables(spark):
    found = {(r.list, r.domain, r.valid_from.day, r.valid_to and r.valid_to.day) for r in validity(_changes(spark)).collect()}
    assert found == {("spam", "bad.example", 1, 5), ("spam", "bad.example", 9, None), ("ads", "x.bad.example", 3, None), ("spam", "example.org", 2, None)}
    captures = spark.createDataFrame([(1, "http://a.b", _day(1))], "page_id long, url string, fetched_at timestamp_ntz")
    assert [r.blocked for r in judge_captures(captures, _changes(spark, [])).collect()] == [False]
    assert judge_captures(captures.limit(0), _changes(spark)).count() == 0
