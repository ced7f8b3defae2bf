from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from paystar.llm.merkle import fold, hex_text, manifest, proof_text, row_digest
from rows import documents


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, fan_out):
    """Brute force: the root of a list of digests, and the siblings of each in the order in which they are hashed."""
    proofs, lines = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, below = [], []
        for first in range(0, len(nodes), fan_out):
            run = nodes[first : first + fan_out]
            for i, leaves in enumerate(lines[first : first + fan_out]):
                for leaf in leaves:
                    proofs[leaf] += run[:i] + run[i + 1 :]
            above.append(h(*run))
            below.append(sum(lines[first : first + fan_out], []))
        nodes, lines = above, below
    return nodes[0], proofs


def plain_leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_manifest(rows, fan_out):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[g])], fan_out) for g in names]
    root, above = plain_tree([t[0] for t in trees], fan_out)
    return sorted(
        (leaf, subroot, root, "".join(proof + more))
        for g, (subroot, proofs), more in zip(names, trees, above)
        for (*_, leaf), proof in zip(sorted(groups[g]), proofs)
    )


COLUMNS = ["doc_id", "text", "lang"]


def leaves(docs):
    return docs.withColumn("group", F.col("lang")).withColumn("digest", row_digest(*map(F.col, COLUMNS)))


@pytest.mark.parametrize("fan_out", [2, 3, 5])
def test_equals_brute_force(spark, fan_out):
    """Groups of 1 to 21 rows, among them nulls, empty texts, repeated ids and repeated rows."""
    sizes = {"de": 1, "en": 21, "é": 8, "fr": 9, None: 3}
    rows = [(100 * g + i, f"text {i} é", lang) for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, None, None), (None, "", "en"), (105, "text 5 é", "en"), (105, "another", "en")]
    docs = documents(spark, [(i, text, lang, "web") for i, text, lang in rows], extra=["slot", "siblings", "size", "order", "row"])
    found = manifest(leaves(docs), ["doc_id"], fan_out).select(
        *(hex_text(F.col(c)) for c in ("digest", "subroot", "root")), proof_text(F.col("siblings")), hex_text(fold(F.col("digest"), F.col("siblings")))
    )
    found = [tuple(r) for r in found.collect()]
    assert sorted(r[:4] for r in found) == plain_manifest(rows, fan_out)
    assert all(folded == root for _, _, root, _, folded in found)


def test_one_row_and_none(spark):
    (row,) = manifest(leaves(documents(spark, [(1, "x" * 300_000)])), ["doc_id"]).collect()
    assert row.root == row.subroot == row.digest and row.siblings == []
    assert manifest(leaves(documents(spark, [])), ["doc_id"]).collect() == []


def test_a_changed_row_gives_another_root(spark):
    proofs = manifest(leaves(documents(spark, [(i, f"t{i}") for i in range(20)])), ["doc_id"])
    changed = row_digest(F.col("doc_id"), F.concat("text", F.when(F.col("doc_id") == 7, "!").otherwise("")), F.col("lang"))
    wrong = proofs.where(fold(changed, F.col("siblings")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [7]
