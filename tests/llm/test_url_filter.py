import random
from datetime import date, timedelta

from paystar.llm.url_filter import filter_captures
from rows import by_id

CAPTURES = "page_id long, url string, fetched_at date, entry string, kept string, _day string"
HISTORY = "entry string, day date, listed boolean"
START = date(2024, 1, 1)


def active(entry, day, history):
    """Brute force: the last day up to ``day`` with a change decides; if added and removed then, it is listed."""
    past = [(d, listed) for e, d, listed in history if e.lower() == entry and d <= day]
    return bool(past) and any(listed for d, listed in past if d == max(past)[0])


def test_captures_against_brute_force(spark):
    draw = random.Random(2)
    hosts = ["a.com", "x.a.com", "y.x.a.com", "b.org", "com", "za.com"]
    entries = [*hosts, "A.com/p", "b.org/p/q"]
    history = [(draw.choice(entries), START + timedelta(draw.randrange(40)), draw.random() < 0.5) for _ in range(80)]
    captures, expected = [], {}
    for i in range(300):
        host, path, day = draw.choice(hosts), draw.choice(["", "/", "/p", "/p/q/"]), START + timedelta(draw.randrange(50))
        url = draw.choice(["http://{}{}", "HTTPS://me:pw@{}:80{}?q=/#x", "https://{}.{}"]).format(host.title(), path)
        if url.startswith("https://") and path and not path.startswith("/"):
            continue
        captures.append((i, url, day, "", "", ""))
        page = host + path.rstrip("/")
        covers = {page, *(host.split(".", k)[-1] for k in range(host.count(".") + 1))}
        expected[i] = sorted(e for e in covers if active(e, day, history))
    found = by_id(filter_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(history, HISTORY)), "page_id")
    assert {i: r.entries for i, r in found.items()} == expected
    assert all(r.kept == (not r.entries) for r in found.values())
    assert 50 < sum(r.kept for r in found.values()) < 250


def test_capitals_count_in_paths_only(spark):
    history = spark.createDataFrame([("Example.COM/About", START, True), ("b.org/p", START, True)], HISTORY)
    urls = ["http://example.com/About", "http://EXAMPLE.com/About/?q", "http://example.com/about", "http://B.org/p", "http://b.org/P"]
    found = by_id(filter_captures(spark.createDataFrame([(i, u, START, "", "", "") for i, u in enumerate(urls)], CAPTURES), history), "page_id")
    assert [found[i].entries for i in range(5)] == [["example.com/About"], ["example.com/About"], [], ["b.org/p"], []]


def test_odd_rows(spark):
    history = spark.createDataFrame([("a.com", START, True), (None, START, True), ("b.com", None, True), ("", START, True)], HISTORY)
    urls = [None, "", "a.com", "http://", "http:///a.com", "http://a.com", "http://a.com", "http://" + "a." * 50_000 + "a.com"]
    rows = [(7, u, START, "", "", "") for u in urls] + [(None, "http://a.com", None, "", "", "")]
    found = filter_captures(spark.createDataFrame(rows, CAPTURES), history).collect()
    assert len(found) == len(rows)
    assert [r.url for r in found if not r.kept] == ["http://a.com"] * 2
    assert filter_captures(spark.createDataFrame([], CAPTURES), history).collect() == []
    assert all(r.kept for r in filter_captures(spark.createDataFrame(rows, CAPTURES), history.limit(0)).collect())
