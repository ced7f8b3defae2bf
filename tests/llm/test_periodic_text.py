import random
import re

import numpy as np

from paystar.llm.periodic_text import collapse_runs, runs_of_texts
from paystar.llm.suffix_runs import find_runs
from paystar.llm.text_arrays import TextChunk
from rows import by_id, documents


def plain_runs(words, least):
    """Brute force: try every period at every place; a stretch belongs to its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= period:
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((i, j - i, p) for (i, j), p in found.items() if j - i >= least)


def repeating_words(draw):
    words = [draw.choice("abcde"[: draw.choice([1, 2, 3, 5])]) for _ in range(draw.randrange(40))]
    part = words[: draw.randrange(1, 8)]
    return words[:5] + part * draw.randrange(6) + words[5:]


def test_runs_equal_brute_force():
    draw = random.Random(1)
    for _ in range(1500):
        words = repeating_words(draw)
        found = find_runs(np.array([*map(ord, words), 0x200]), 2)
        assert list(zip(*(x.tolist() for x in found))) == plain_runs(words, 2)


def test_runs_do_not_cross_texts():
    texts = ["a b " * 10, "a b " * 10, "", "b " * 11, "b " * 12]
    found = list(zip(*(x.tolist() for x in runs_of_texts(TextChunk(texts)))))
    assert found == [(0, 0, 20, 2), (1, 0, 20, 2), (4, 0, 12, 1)]


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_documents_and_odd_rows(spark):
    draw = random.Random(2)
    texts = [draw.choice([" ", "\n", " \t"]).join(repeating_words(draw)) for _ in range(200)]
    texts += [None, "", " \n", "é é " * 30, "x" * 200_000, "lorem ipsum dolor " * 40_000, "one \x1c two\x85 " * 9]
    rows = list(enumerate(texts)) + [(None, "a " * 12), (1000, "a " * 12), (1000, "a " * 12)]
    found = by_id(collapse_runs(documents(spark, rows, extra=["runs", "collapsed", "start"])))
    assert len(found[1000]) == 2 and found[None].collapsed == "a"
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(r) for r in found[i].runs]
        assert runs == (plain_runs(words, 12) if len(words) < 1000 else [(0, 120_000, 3)])
        assert found[i].collapsed == plain_collapse(words, runs)
    assert collapse_runs(documents(spark, [])).collect() == []
