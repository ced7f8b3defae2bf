"""Find documents that are the text of a known licence.

A text is brought into a canonical form: lower case, no punctuation, no copyright notices, one spelling
for words with several, single spaces.  Its digest is looked up among the digests of known licences by
a hash join, so a licence is found in any layout, and only if the whole text is that licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Set
from hashlib import blake2b
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm.frames import portions
from paystar.llm.text_arrays import decoded

#: Spellings that count as equal in licence texts.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "capitalisations": "capitalizations",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "emphasised": "emphasized",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "maximise": "maximize",
    "modelled": "modeled",
    "modelling": "modeling",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "organise": "organize",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

#: Where a copyright notice begins: with a sign or a year, or at the start of a line with a holder.
_NOTICE = re.compile(
    r"\bcopyright[\s:,]*(?:\(c\)|©|[\[<{]|(?:19|20)\d\d)|©|\(c\)\s*(?:copyright\b|(?:19|20)\d\d)|\A\W*\(c\)"
    r"|^[^\w\n]*copyright(?:[ \t]+by)?[ \t]+(?!(?:and|are|disclaimer|doctrine|holder|if|in|interest|is|law|license|like|line|"
    r"notice|of|on|or|owner|ownership|patent|permission|resulting|statement|treaty)s?\b|the\s+(?:software|library|program)\b)\w",
    re.MULTILINE,
)
_RESERVED = re.compile(r"\ball\s+rights\s+reserved\b")
_WORD = re.compile(r"[^\W_]+")
_WORD_OR_GAP = re.compile(r"[^\W_]+|\n[^\S\n]*\n")
#: Words of terms and sentences, which no name, year or address of a notice has.
_TERMS = frozenset(
    "are be commercial conditions except forbidden is license licensed must no not only permitted prohibited provided "
    "require requires shall subject terms under use without you".split()
)
#: Words of notices that are written in small letters: what joins names, and what stands for them in a template.
_IN_NOTICES = frozenset(
    "a al and at author authors by c contributor contributors copyright copyrighted de der et for from holder holders inc llc ltd "
    "name of or others organization owner owners present project rights team the to van von year years yyyy".split()
)
#: Other words in small letters that a notice may have, such as an unusual name, and words of one in capitals only.
OTHER_WORDS, CAPITALS = 2, 20
#: Words by which the place is known where a licence begins, or goes on after a notice.
OPENING_WORDS = 4


def _words(text: str) -> list[str]:
    return [SPELLINGS.get(w, w) for w in _WORD.findall(text)]


def _notice_end(text: str, start: int, openings: Set[str]) -> int:
    """Where a notice ends: before a licence's opening, before the line with the first term, or with its paragraph."""
    ahead: list[re.Match] = []
    for found in _WORD_OR_GAP.finditer(text, start):
        if found[0][0] == "\n":
            return found.start()
        ahead = [*ahead[1 - OPENING_WORDS :], found]
        if " ".join([SPELLINGS.get(w[0], w[0]) for w in ahead]) in openings:
            return ahead[0].start()
        if SPELLINGS.get(found[0], found[0]) in _TERMS:
            # the term may belong to an opening that began before it
            rest = list(islice(_WORD.finditer(text, found.end()), OPENING_WORDS - 1))
            near = [*ahead, *rest]
            for i in range(len(ahead)):
                if " ".join([SPELLINGS.get(w[0], w[0]) for w in near[i : i + OPENING_WORDS]]) in openings:
                    return near[i].start()
            line = text.rfind("\n", start, found.start())
            return found.start() if line < 0 else line
    return len(text)


def _is_notice(written: str) -> bool:
    """Whether a stretch from "copyright" on has only years, names and addresses, and no prose or code."""
    small = [w for w in written.split() if not re.search(r"[\d@©]|://|www\.", w) and w == w.lower() and _WORD.search(w)]
    if not re.search(r"[^\W\d_]", written) or written in (written.lower(), written.upper()):
        return len(_WORD.findall(written)) <= CAPITALS  # the case tells nothing
    return sum(not _IN_NOTICES.issuperset(_WORD.findall(w)) for w in small) <= OTHER_WORDS


def _parts(text: str, openings: Set[str]) -> list[list[str]]:
    """Words of a text, apart where a copyright notice stood between them."""
    written = text.replace("\r\n", "\n").replace("\r", "\n")
    text = written.lower()
    if len(text) != len(written):  # a few capitals become two characters
        written = text
    text = _RESERVED.sub(lambda found: " " * len(found[0]), text)
    parts, at = [], 0
    while notice := _NOTICE.search(text, at):
        parts.append(_words(text[at : notice.start()]))
        at = _notice_end(text, notice.end(), openings)
        if not _is_notice(written[notice.start() : at]):
            parts[-1] += _words(text[notice.start() : at])
    return [*parts, _words(text[at:])]


def canonical(text: str, openings: Set[str] = frozenset()) -> str:
    """The canonical form of a text; texts that differ only in form have the same one.

    ``openings`` are those of the known licences.  They show where a notice ends that has no line of its own.
    """
    return " ".join([word for part in _parts(text, openings) for word in part])


def find_openings(known: DataFrame) -> frozenset[str]:
    """The first words of each text, and those that follow a copyright notice in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [part[:OPENING_WORDS] for text in decoded(batch["text"]) for part in _parts(text, frozenset())]
            yield pa.record_batch({"opening": pa.array({" ".join(p) for p in parts if len(p) == OPENING_WORDS}, pa.string())})

    return frozenset(r.opening for r in known.select("text").mapInArrow(run, "opening string").distinct().collect())


def add_digests(texts: DataFrame, key: str, openings: Set[str]) -> DataFrame:
    """``key`` and ``digest`` of every row's canonical text; null if no word is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            forms = (canonical(text, openings) for text in decoded(batch["text"]))
            digests = [blake2b(f.encode("utf-8", "replace"), digest_size=16).hexdigest() if f else None for f in forms]
            yield pa.record_batch([batch[key], pa.array(digests, pa.string())], names=[key, "digest"])

    return texts.select(key, "text").mapInArrow(run, f"`{key}` {dict(texts.dtypes)[key]}, digest string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The licence that each document is, if it is one.

    ``docs`` needs ``doc_id`` and ``text``; ``known`` has ``license_id`` and ``text``.  Returns one row per
    input row: ``doc_id``, ``digest`` and ``license_id``, which is null for any other text.  If several
    known licences have the same canonical text, the first id in code-point order counts.  A null, empty
    or wordless text has no digest and is no licence.
    """
    openings = find_openings(known)
    digests = add_digests(known, "license_id", openings).where("digest is not null")
    licenses = digests.groupBy("digest").agg(F.min("license_id").alias("license_id"))
    return add_digests(docs, "doc_id", openings).join(licenses, "digest", "left").select("doc_id", "digest", "license_id")
