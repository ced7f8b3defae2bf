import zlib
from collections import Counter

from paystar.llm.sharding import SIXTEEN_SHARDS, assign_shards, with_new_region
from rows import by_id, documents


def test_sizes_slots_and_growth(spark):
    rows = [(i, "é" * (i % 7)) for i in range(3_000)] + [(3_000, None), (None, "x"), (None, None), (5, "again")]
    docs = documents(spark, rows, extra=["size", "before", "shard", "slot"])
    found = assign_shards(docs, SIXTEEN_SHARDS, with_new_region(SIXTEEN_SHARDS, 16)).collect()
    assert len(found) == len(rows)
    texts = {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows}
    assert {(r.doc_id, r["size"], r.text_crc32) for r in found} == texts
    for shard, n in Counter(r.shard for r in found).items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
        assert 0 <= shard < 16 and 120 < n < 260
    assert all(r.grown_shard in (r.shard, 16) for r in found)
    assert 100 < sum(r.grown_shard == 16 for r in found) < 260


def test_weights_decide_shares_and_confine_movement(spark):
    docs = documents(spark, [(i, "") for i in range(4_000)])
    tree = {"a": {"r": {0: 1.0, 1: 3.0}}, "b": {"r": {2: 4.0, 3: 0.0}}}
    moved = {"a": {"r": {0: 3.0, 1: 1.0}}, "b": {"r": {2: 4.0, 3: 0.0}}}  # only inside region a
    before = by_id(assign_shards(docs, tree))
    counts = Counter(r.shard for r in before.values())
    assert 400 < counts[0] < 600 and 1_350 < counts[1] < 1_650 and counts[3] == 0
    for i, row in by_id(assign_shards(docs, moved)).items():
        assert row.shard == before[i].shard or {row.shard, before[i].shard} == {0, 1}


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), SIXTEEN_SHARDS).collect() == []
