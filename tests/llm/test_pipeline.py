import os
from collections import Counter

import corpus_pipeline
from paystar.llm.mixing import WORD, mixed_texts
from paystar.llm.simhash import near_duplicates, one_of_each_group
from rows import documents


def test_one_of_each_group(spark):
    same = "a b c d e f g"
    rows = [(5, same), (3, same), (3, same), (None, same), (None, "q r s t u"), (None, "q r s t u"), (3, "v w x y z"), (9, None), (8, "")]
    docs = documents(spark, rows, extra=["fingerprint", "component_id"])
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(3, same), (3, "v w x y z"), (8, ""), (None, "q r s t u")]
    assert one_of_each_group(documents(spark, [])).collect() == []


def test_mixed_texts_hold_the_words_of_the_mix(spark):
    rows = [(i, " w1\tw2\n" + "w " * (i % 40), "en", f"s{i % 2}") for i in range(200)]
    rows += [(300, "a b", "en", None), (300, "a b", "en", None), (301, None, "en", "s0"), (302, " ", "en", "s0")]
    docs = documents(spark, rows, extra=["size", "taken"])
    mixed = mixed_texts(docs)
    assert mixed.columns == docs.columns
    found = mixed.selectExpr("*", f"regexp_count(text, r'{WORD}') words").collect()
    total = Counter()
    for r in found:
        total[r.source] += r.words
        assert r.n_chars == len(r.text)
        assert any(r.text == t or t.startswith(r.text) for i, t, *_ in rows if i == r.doc_id)
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    assert total[None] == 2 * sizes[None]
    assert 0 <= 1.5 * sum(sizes.values()) - sum(total.values()) < 3


def test_the_mix_stage_passes_on_whole_texts(spark):
    for sizes in ([10, 10, 10], [7], [5, 1_000], [1, 2, 3, 500]):
        rows = [(i, "w " * n, "en", "s") for i, n in enumerate(sizes)]
        found = corpus_pipeline.mix_to_weights(spark, documents(spark, rows), "").collect()
        assert all(r.text == rows[r.doc_id][1] and r.n_chars == len(r.text) for r in found)
        assert abs(sum(len(r.text.split()) for r in found) - 1.5 * sum(sizes)) <= max(sizes) / 2 + 1


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, before = docs.dtypes, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder).cache()
        assert docs.dtypes == columns and 0 < docs.count() < before
        before = docs.count()
    groups = near_duplicates(docs)
    assert groups.count() == groups.select("component_id").distinct().count()
    assert corpus_pipeline.run(spark, folder).where("n_tokens > 0").count() > before
