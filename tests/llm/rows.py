"""Small inputs that the tests of the corpus operators share.  All texts are made up for the tests."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, extra=()):
    """A table of documents from (doc_id, text) or (doc_id, text, lang, source) rows, with further string columns."""
    full = [(r[0], r[1], *(r[2:] or ("en", "web")), None if r[1] is None else len(r[1]), *["x"] * len(extra)) for r in rows]
    return spark.createDataFrame(full, ", ".join([DOCUMENTS, *(f"`{c}` string" for c in extra)]))


def by_id(df, key="doc_id"):
    """Collected rows, by id; a repeated id has a list."""
    found = {}
    for row in df.collect():
        found.setdefault(row[key], []).append(row)
    return {k: v[0] if len(v) == 1 else v for k, v in found.items()}


def smallest_reachable(ids, linked):
    """Brute force: the smallest id that each id reaches over ``linked(a, b)``."""
    group = {i: {i} for i in ids}
    for a in ids:
        for b in ids:
            if a < b and linked(a, b) and group[a] is not group[b]:
                group[a] |= group[b]
                for i in group[b]:
                    group[i] = group[a]
    return {i: min(g) for i, g in group.items()}
