import os
import random

import numpy as np

from paystar.llm.lexicon_automaton import build_automaton, order_terms
from paystar.llm.text_arrays import TextChunk
from paystar.llm.toxicity import find_terms, fit_toxicity, judge_documents, score_toxicity
from rows import by_id, documents


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_find(word, terms):
    exact = [1 + len(terms) + i for i, t in enumerate(terms) if word.startswith(t)]
    near = [1 + i for i, t in enumerate(terms) if len(t) >= 5 and edits(word, t) <= 1]
    return max(exact + near, default=0)


def test_automaton_equals_brute_force():
    draw = random.Random(3)
    terms = order_terms("".join(draw.choices("abcd", k=draw.randrange(2, 9))) for _ in range(40))
    words = ["".join(draw.choices("abcdé\U0001d518", weights=[9, 9, 9, 9, 1, 1], k=draw.randrange(1, 10))) for _ in range(3000)]
    chunk = TextChunk([" ".join(words)])
    ends = np.append(chunk.word_starts[1:] - 1, len(chunk.codes) - 1)
    found = build_automaton(terms).read(chunk.codes, chunk.word_starts, ends)
    assert found.tolist() == [plain_find(w, terms) for w in words]
    assert not build_automaton([]).read(chunk.codes, chunk.word_starts, ends).any()


def test_quotation_counts_for_less_than_abuse():
    """Made-up sentences around a made-up term."""
    texts = ["you are a zorgle, go", "a zorgle it was", "he said zorgle again", 'they wrote "zorgle" there', 'a "fine" day for a zorgle "here"']
    found = find_terms(TextChunk(texts), build_automaton(["zorgle"]))
    abuse = dict(zip(found.text.tolist(), found.abuse.tolist()))
    assert abuse[0] > abuse[1] > abuse[2] > abuse[3]
    assert abuse[4] == abuse[1]


def made_up_texts(draw):
    """Made-up prose; every third text abuses with one of two made-up terms."""
    words = ["".join(draw.choices("aeioulmnrst", k=draw.randrange(3, 9))) for _ in range(800)]
    rows, toxic = [], []
    for i in range(300):
        text = draw.choices(words, k=60)
        if i % 3 == 0:
            for at in (5, 20, 40):
                text[at] = draw.choice(["zorgle", "blefwit"])
        rows.append((i, " ".join(text)))
        toxic.append((i, 1, int(i % 3 == 0)))
    return rows, toxic, words


def test_misspelt_terms_and_odd_rows(spark):
    draw = random.Random(5)
    rows, toxic, words = made_up_texts(draw)
    labels = spark.createDataFrame([*toxic, (None, 1, 1), (4, 0, None)], "doc_id long, quality int, toxic int")
    model = fit_toxicity(documents(spark, rows), labels)
    assert {t[:4] for t in model.terms} == {"zorg", "blef"}
    prose = draw.choices(words, k=50)
    odd = [
        (1, " ".join([*prose, "ZORGLE", *prose[:9], "blefwit"])),
        (2, " ".join([*prose, "zorgl", *prose[:9], "bl3fwit", "zorggle"])),
        (3, " ".join(prose)),
        (4, None), (5, ""), (None, "x"), (7, "zorgle " * 90_000), (8, " ".join(prose) * 2_000), (9, " \n\t"), (9, " \n\t"),
    ]
    found = by_id(score_toxicity(documents(spark, odd, extra=["score", "toxic", "n_terms"]), model))
    assert [found[i].score > 0.5 for i in (1, 2, 3, 4, 5, None, 7, 8)] == [True, True, False, False, False, False, True, False]
    assert found[2].n_terms == 3 and len(found[9]) == 2
    assert score_toxicity(documents(spark, []), model).count() == 0
    untrained = fit_toxicity(documents(spark, rows), labels.limit(0))
    assert {r.score for r in score_toxicity(documents(spark, odd), untrained).collect()} == {0.5}


def test_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    rows = judge_documents(spark, folder).collect()
    assert len(rows) == spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
    assert all(r.predicted == (r.score >= 0.5) for r in rows)
    known = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert sum(a == b for a, b in known) / len(known) > 0.95
