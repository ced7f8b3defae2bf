from collections import Counter, defaultdict

import pytest

from paystar.llm.mixing import mix_sources
from rows import documents


def filled(sizes, weights, total):
    """Targets by handing out the excess of capped sources again and again."""
    capped, open_to = {}, dict(weights)
    while open_to:
        rest = total - sum(capped.values())
        share = {s: rest * w / sum(open_to.values()) for s, w in open_to.items()}
        over = [s for s in share if share[s] > 2 * sizes[s]]
        if not over:
            return capped | share
        for s in over:
            capped[s] = 2 * sizes[s]
            del open_to[s]
    return capped


def test_targets_and_taken_words(spark):
    rows = [(i, "w " * (i % 50), "en", f"s{min(i % 9, 5)}") for i in range(2_000)]
    rows += [(2_000 + i, "a\tb\vc d", "en", None) for i in range(30)] + [(3_000, None, "en", "empty")]
    docs = documents(spark, rows, extra=["size", "before", "target", "_source"])
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    assert sizes[None] == 90 and all(r.source_size == sizes[r.source] for r in found)
    order = sorted(filter(None, sizes)) + [None]
    expected = filled(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    assert target == pytest.approx(expected)
    assert all(target[s] - 1 <= taken[s] <= target[s] for s in sizes)
    assert sorted(map(tuple, mix_sources(docs.repartition(5)).collect()), key=str) == sorted(map(tuple, found), key=str)


def test_repeated_rows_and_empty_table(spark):
    found = mix_sources(documents(spark, [(1, "a b c"), (1, "a b c"), (1, "a b c")])).collect()
    words = defaultdict(int)
    for r in found:
        words[r.doc_id] += r.taken
    assert words == {1: 13}  # one and a half times nine words, rounded down
    assert mix_sources(documents(spark, [])).collect() == []
