import random

import xxhash

from paystar.llm.simhash import near_duplicates
from rows import by_id, documents, smallest_reachable

VOCABULARY = [f"w{i}" for i in range(300)]


def plain_fingerprint(text, n=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def texts():
    draw = random.Random(3)
    rows, i = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "É x y"), (6, "é x y")], 10
    for _ in range(40):
        words = draw.choices(VOCABULARY, k=draw.choice([3, 40, 400]))
        for _ in range(4):
            rows.append((i, " ".join(words)))
            i += 1
            words = words.copy()
            words[draw.randrange(len(words))] = draw.choice(VOCABULARY)
    return [*rows, (i, " ".join(draw.choices(VOCABULARY, k=60_000)))]


def test_groups_and_fingerprints_equal_brute_force(spark):
    rows = texts()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = by_id(near_duplicates(documents(spark, rows, extra=["fingerprint", "known", "a", "tile", "component_id"])))
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(rows) - 20


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(7, "a b c d e"), (7, "a b c d e"), (None, "a b c d e"), (None, "q r s t u v")]
    found = by_id(near_duplicates(documents(spark, rows)))
    assert [r.component_id for r in found[7]] == [7, 7]
    assert sorted((r.component_id for r in found[None]), key=str) == [7, None]
    assert near_duplicates(documents(spark, [])).collect() == []
