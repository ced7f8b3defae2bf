import random

import pytest

from paystar.llm.language_id import fit_languages, identify_languages
from rows import by_id, documents

#: Syllables of three languages made up for the test.
SYLLABLES = {"aa": "ka lo mi tu ren sha".split(), "bb": "xö zü gräf ßen ick dor".split(), "cc": "the ing wor ald ess ny".split()}


def text(draw, language, words):
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.choice([1, 2, 3]))) for _ in range(words)).title()


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(7)
    rows = [(i, text(draw, lang, 60), lang, "s") for i, lang in enumerate(["aa", "bb", "cc", "cc"] * 40)]
    return fit_languages(documents(spark, [*rows, (900, None, "aa", "s"), (901, "ka", None, "s"), (None, "ka", "dd", "s")]))


def test_single_and_mixed_texts(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    draw, rows, expected = random.Random(8), [], {}
    for i in range(90):
        a, b = draw.sample(list(SYLLABLES), 2)
        mixed = i % 3 == 0
        rows.append((i, text(draw, a, 70) + " 123 $$$\n" + (text(draw, b, 30) if mixed else "")))
        expected[i] = [a, b] if mixed else [a]
    found = by_id(identify_languages(documents(spark, rows, extra=["lang_pred", "score"]), model))
    assert {i: r.languages for i, r in found.items()} == expected
    for i, r in found.items():
        assert r.lang_pred == expected[i][0]
        assert abs(r.score - (0.7 if i % 3 == 0 else 1)) < 0.05


def test_a_rare_language_is_learned(spark):
    draw = random.Random(9)
    rows = [(i, text(draw, "cc" if i < 3 else ("aa", "bb")[i % 2], 40), "cc" if i < 3 else ("aa", "bb")[i % 2], "s") for i in range(3_000)]
    model = fit_languages(documents(spark, rows), most=20)
    assert model.languages == ["aa", "bb", "cc"]
    found = identify_languages(documents(spark, [(i, text(draw, "cc", 40)) for i in range(20)]), model).collect()
    assert {r.lang_pred for r in found} == {"cc"}


def test_odd_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "123 $ \n"), (4, "ka" * 100_000), (5, "東京"), (None, "shamitu"), (6, "gräf"), (7, "\u2764\ufe0f" * 9)]
    found = by_id(identify_languages(documents(spark, rows), model))
    assert all((found[i].lang_pred, found[i].score, found[i].languages) == ("und", 0, []) for i in (1, 2, 3, 7))
    assert found[4].lang_pred == found[None].lang_pred == "aa" and found[6].lang_pred == "bb"
    assert found[5].lang_pred in model.languages and 0 < found[5].score <= 1
    assert identify_languages(documents(spark, []), model).collect() == []
    nothing = fit_languages(documents(spark, []))
    assert {r.lang_pred for r in identify_languages(documents(spark, rows), nothing).collect()} == {"und"}
