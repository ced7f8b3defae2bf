import os
import random
import re
from collections import Counter

import pytest

from paystar.llm.quality_classifier import fit_quality, keep_good, score_quality
from paystar.llm.quality_rules import apply_rules, fit_rules, keep_by_rules, text_counts
from rows import by_id, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made up for the test: white space, repeated lines and windows, symbols, letters beyond the first plane.
ODD = [
    "", " \t\n\n", "a", "a b c d e a b c d e", "a b c d e f", "x x x x x x", "one\none\n\n\n two\none\r\n", "#*$%&|<> é 𝔘𝔫𝔦  ",
    "a b c d\ne a b c d\ne", "l1 w\n" * 5 + "l1 w", "q" * 50_000, "r s t u v w " * 3_000 + "end",
]


def plain_counts(text):
    words, lines, seen, again = WORD.findall(text), text.split("\n"), set(), 0
    for line in filter(WORD.search, lines):
        again += line in seen
        seen.add(line)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), again, len(repeated)


def test_counts_equal_brute_force():
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choices(["a", "b", " ", "\n", "\t", "é", "$"], k=draw.randrange(200))) for _ in range(400)]
    found = list(zip(*text_counts(texts).values()))
    assert found == [plain_counts(t) for t in texts]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    return [spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels")]


def accuracy(found, labels):
    known = [(found[r.doc_id], r.quality) for r in labels.collect()]
    return sum(int(a) == b for a, b in known) / len(known)


def test_classifier_on_labels_it_has_not_seen(tables):
    docs, labels = tables
    model = fit_quality(docs, labels.where("doc_id % 3 != 0"))
    scores = {i: r.score >= 0.7 for i, r in by_id(score_quality(docs, model)).items()}
    assert accuracy(scores, labels.where("doc_id % 3 = 0")) > 0.95
    assert {r.doc_id for r in keep_good(docs, model).select("doc_id").collect()} == {i for i, good in scores.items() if good}


def test_rules_on_labels_they_have_not_seen(tables):
    docs, labels = tables
    model = fit_rules(docs, labels.where("doc_id % 3 != 0"))
    found = by_id(apply_rules(docs, model))
    sound = labels.where("doc_id % 3 = 0").where(labels.doc_id.isin([i for i, r in found.items() if not r.base_failed]))
    assert accuracy({i: r.kept for i, r in found.items()}, sound) > 0.93
    for r in found.values():
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_odd_rows(spark, tables):
    docs, labels = tables
    odd = documents(spark, [(1, None), (1, ""), (None, "word " * 12), (2, "x" * 200_000)], extra=["score", "kept", "label"])
    empty = labels.limit(0)
    for fit, score, keep in ((fit_quality, score_quality, keep_good), (fit_rules, apply_rules, keep_by_rules)):
        model = fit(docs, labels.union(spark.createDataFrame([(None, 1, 0), (5, None, 0)], labels.schema)))
        assert score(odd, model).count() == 4
        assert keep(odd, model).columns == odd.columns
        assert score(documents(spark, []), model).collect() == []
        untrained = fit(docs, empty)
        assert score(odd, untrained).count() == 4
    assert {r.probability for r in apply_rules(odd, untrained).collect()} == {0.5}
