import numpy as np

from paystar.llm.embedding_dedup import near_duplicate_vectors
from rows import by_id, smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int, x string, links string, first_id string"


def vectors():
    draw = np.random.default_rng(5)
    rows, i = [], 0
    for _ in range(60):
        centre = draw.normal(size=16)
        for _ in range(6):
            v = (centre + draw.normal(size=16) * draw.choice([0.0, 0.12, 0.2, 0.4])).astype(np.float32) * draw.choice([1, 3])
            rows.append((i, v.tolist(), int(draw.integers(2))))
            i += 1
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows += [(i + k, v, 0) for k, v in enumerate(odd)] + [(i + 20, rows[0][1], None), (i + 21, rows[0][1], None)]
    return rows


def test_links_and_components_equal_brute_force(spark):
    rows = vectors()
    usable = {
        i: (np.array(v, float), label)
        for i, v, label in rows
        if v and label is not None and None not in v and np.isfinite(v).all() and any(v)
    }

    def linked(a, b):
        if a not in usable or b not in usable:
            return False
        (x, p), (y, q) = usable[a], usable[b]
        return p == q and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98

    ids = [r[0] for r in rows]
    expected = smallest_reachable(ids, linked)
    found = by_id(near_duplicate_vectors(spark.createDataFrame([(*r, "", "", "") for r in rows], SCHEMA)), "vec_id")
    assert {i: r.n_links for i, r in found.items()} == {a: sum(linked(a, b) for b in ids if b != a) for a in ids}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i for i, r in found.items() if r.kept} == {i for i in ids if expected[i] == i}
    assert sum(r.n_links for r in found.values()) > 100


def test_copies_count_as_often_as_they_occur_and_empty_table(spark):
    rows = [(i, [1.0, 0.5], 1, "", "", "") for i in range(5)] + [(9, [2.0, 1.0], 1, "", "", "")]
    found = by_id(near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)), "vec_id")
    assert {r.n_links for r in found.values()} == {5} and {r.component_id for r in found.values()} == {0}
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
