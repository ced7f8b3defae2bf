import textwrap

from paystar.llm.license_scan import canonical, find_licenses
from paystar.llm.license_texts import KNOWN_LICENSES, known_texts
from rows import by_id, documents


def test_layouts_and_spellings(spark):
    mit, zlib = KNOWN_LICENSES["MIT"], KNOWN_LICENSES["Zlib"]
    rows = {
        "MIT": [mit, mit.upper(), " ".join(mit.split()), "  Copyright (c) 2020 A. Person\n\n" + mit, "/* © B */\r\n" + mit.replace("\n", "\r\n"), mit + "\nAll rights reserved."],
        "Zlib": [zlib.replace("acknowledgment", "acknowledgement").replace(",", " ,")],
        None: [mit + " And one more condition.", mit[:-200], "", None, "...", "Copyright (c) 2020", "x" * 300_000],
    }
    texts = [(name, text) for name, group in rows.items() for text in group]
    known = spark.createDataFrame([*KNOWN_LICENSES.items(), ("MIT-copy", mit), ("empty", ""), ("null", None)], "license_id string, text string")
    docs = documents(spark, [(i, t) for i, (_, t) in enumerate(texts)] + [(0, mit)], extra=["digest", "license_id"])
    found = by_id(find_licenses(docs, known))
    assert [r.license_id for r in found.pop(0)] == ["MIT", "MIT"]
    assert {i: r.license_id for i, r in found.items()} == {i: name for i, (name, _) in enumerate(texts) if i}
    assert find_licenses(documents(spark, []), known).collect() == []


def test_known_licenses_differ():
    assert len({canonical(t) for t in KNOWN_LICENSES.values()}) == len(KNOWN_LICENSES)
    assert canonical("The  Licence,\nwhilst") == canonical("the license: while") == "the license while"


def license_ids(spark, texts):
    known = spark.createDataFrame(known_texts(), "license_id string, text string")
    found = by_id(find_licenses(documents(spark, list(enumerate(texts))).repartition(16), known))
    return [found[i].license_id for i in range(len(texts))]


def test_common_licenses_with_and_without_heading(spark):
    mit = KNOWN_LICENSES["MIT"].removeprefix("MIT License\n")
    texts = [mit, "The ISC License\n\n" + KNOWN_LICENSES["ISC"], *map(KNOWN_LICENSES.get, ["Apache-2.0", "BSD-3-Clause", "GPL-3.0", "CC0-1.0"])]
    assert license_ids(spark, texts) == ["MIT", "ISC", "Apache-2.0", "BSD-3-Clause", "GPL-3.0", "CC0-1.0"]


def test_every_license_at_any_width_and_on_one_line(spark):
    notices = ["", "Copyright (c) 2024 Jane Doe and Others, Inc. All rights reserved.\n\n", "Copyright The Example Authors\n\n"]  # made up
    cases = []
    for name, text in KNOWN_LICENSES.items():
        for notice in notices:
            flat = " ".join((notice + text).split())
            cases += [(name, notice + text), (name, flat)]
            cases += [(name, textwrap.fill(flat, width, break_long_words=False)) for width in range(20, 121, 4)]
    assert license_ids(spark, [text for _, text in cases]) == [name for name, _ in cases]


def test_headings_and_further_terms(spark):
    mit, isc = KNOWN_LICENSES["MIT"].removeprefix("MIT License\n"), KNOWN_LICENSES["ISC"]
    notice = "Copyright (c) 2024 Jane Doe"  # made up, as are the terms below
    texts = [mit, f"The MIT License (MIT)\n\n{notice}\n{mit}", f"ISC License {notice} {isc}", KNOWN_LICENSES["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2024 Jane Doe")]
    assert license_ids(spark, texts) == ["MIT", "MIT", "ISC", "Apache-2.0"]
    changed = [f"{notice}. You must not sell it. {mit}", f"{notice}\nCommercial use is forbidden.\n{mit}", f"{mit}\n{notice}\n\nOne more condition."]
    assert license_ids(spark, changed) == [None] * 3


def test_prose_and_code_after_a_notice_are_no_notice(spark):
    mit, notice = KNOWN_LICENSES["MIT"], "Copyright (c) 2020 Jane Doe"  # made up, as are the texts below
    more = [
        f"{mit}\nCopyright 2020 Jane Doe wrote this long story about dragons and the people who feed them",
        f"{mit}\n{notice}\nint main(void) {{ puts(\"hello\"); return 0; }}",
        f"{notice}. This tool converts images from one format to another.\n\n{mit}",
        f"{notice} <jane@example.com>, https://example.com/jane and contributors\n\n{mit}",
    ]
    assert license_ids(spark, more) == [None, None, None, "MIT"]
