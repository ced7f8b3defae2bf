"""Encode and decode texts with a word-level BPE vocabulary by walking a trie of the distinct words.

The distinct words of a batch are visited in sorted order, which is the depth-first order of their
trie.  For every node the walk keeps the last token of the encoding of that prefix; words with a
common beginning share these states, so each prefix is solved once.  The last token of a prefix is
the one suffix token that byte-pair merging would leave next to the last token before it, so the
states alone give the whole encoding back, from the end of the word to its start.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import normalizers

from paystar.llm.frames import portions, table

#: Words whose encodings a task keeps for its next texts, and pair checks that it keeps.
KEPT_WORDS, KEPT_PAIRS = 200_000, 500_000


def _byte_letters() -> dict[int, str]:
    """The printable stand-in of every byte: itself, or a letter from 256 on if it isn't visible."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordBpe:
    """A tokenizer file of the kind "BPE with word ends": lower case, white space dropped.

    ``definition`` is the text of the file.  Strings of special tokens in a text become their ids.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not self.end or spec["decoder"] is not None:
            raise ValueError("not a BPE vocabulary with word ends and plain decoding")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.ids: dict[str, int] = model["vocab"]
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        self.letters = _byte_letters()
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merge_rank = {(self.ids[a], self.ids[b]): r for r, (a, b) in enumerate(merges)}
        self.made_by = {self.ids[a + b]: (r, self.ids[a], self.ids[b]) for r, (a, b) in enumerate(merges)}
        # tokens that can stand inside a word and at its end, and how long those with a given last letters are
        self.inner = {t: i for t, i in self.ids.items() if not t.endswith(self.end)}
        self.final = {t.removesuffix(self.end): i for t, i in self.ids.items() if t.endswith(self.end)}
        self.inner_lengths, self.final_lengths = map(self._lengths, (self.inner, self.final))
        self.stable: dict[tuple[int, int], bool] = {}
        self.known = self._special_pieces()

    def _special_pieces(self) -> dict[str, tuple[bytes, str]]:
        """Ids in bytes and decoding, by piece; words are added as they come."""
        return {t: (np.array([i], "<u4").tobytes(), t) for t, i in self.special.items()}

    @staticmethod
    def _lengths(tokens: Iterable[str]) -> dict[str, list[int]]:
        found = defaultdict(set)
        for t in tokens:
            found[t[-2:]].add(len(t))
        return {tail: sorted(n, reverse=True) for tail, n in found.items()}

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether merging leaves tokens a and b as they are when they stand side by side.

        The merges that made them are undone from the last one back.  If the letters at the seam
        could merge with each other before the merge just undone, that one would never have happened.
        On equal ranks the merge further left comes first.
        """
        before = len(self.merge_rank)
        while self.merge_rank.get((a, b), before) >= before:
            made_a, made_b = self.made_by.get(a), self.made_by.get(b)
            if made_a is None and made_b is None:
                return True
            if made_b is None or made_a is not None and made_a[0] > made_b[0]:
                before, a = made_a[0], made_a[2]
            else:
                before, b = made_b[0] + 1, made_b[1]
        return False

    def _last_token(self, word: str, end: int, before: list[tuple[int, int]], at_end: bool) -> tuple[int, int]:
        """Id and start of the last token of ``word[:end]``; ``before`` has the same for shorter prefixes."""
        tokens, lengths = (self.final, self.final_lengths) if at_end else (self.inner, self.inner_lengths)
        tail = word[max(0, end - 2) : end]
        for n in (*lengths.get(tail, ()), 1) if len(tail) == 2 else (1,):
            token = tokens.get(word[end - n : end]) if n <= end else None
            if token is None:
                continue
            if n == end:
                pair = None
            else:
                pair = before[end - n][0], token
                if pair not in self.stable:
                    self.stable[pair] = self._stay_apart(*pair)
            if pair is None or self.stable[pair]:
                return token, end - n
        raise ValueError(f"no encoding of {word[:end]!r}")

    def walk(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Ids of every distinct word, in the depth-first order of their trie."""
        states, last = [(-1, 0)], ""  # states[n]: last token of the first n letters
        for word in sorted(words):
            shared, most = 0, min(len(states) - 1, len(word) - 1)
            while shared < most and word[shared] == last[shared]:
                shared += 1
            del states[shared + 1 :]
            for end in range(shared + 1, len(word)):
                states.append(self._last_token(word, end, states, False))
            token, start = self._last_token(word, len(word), states, True)
            ids = [token]
            while start:
                token, start = states[start]
                ids.append(token)
            last = word
            yield word, ids[::-1]

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that aren't known yet."""
        if len(self.known) > KEPT_WORDS:
            self.known = self._special_pieces()
        if len(self.stable) > KEPT_PAIRS:
            self.stable = {}
        new = pieces - self.known.keys()
        spelled = {p if p.isascii() and p.isprintable() else self._letters_of(p): p for p in new}
        for word, ids in self.walk(spelled):
            self.known[spelled[word]] = np.array(ids, "<u4").tobytes(), " ".join(map(self.names.__getitem__, ids))

    def _letters_of(self, piece: str) -> str:
        return piece.encode().decode("latin1").translate(self.letters)

    def split(self, text: str) -> list[str]:
        """The pieces of a text that are encoded each on its own; special tokens stay whole."""
        out, at = [], 0
        for m in self.specials.finditer(text):
            out += [*self._plain(text[at : m.start()]), m[0]]
            at = m.end()
        return out + self._plain(text[at:])

    def _plain(self, text: str) -> list[str]:
        # Python's own tables order some newer combining marks that this vocabulary's texts keep as they are
        # lower case letter by letter: a sigma at the end of a word is no special case
        text = text if text.isascii() else normalizers.NFC().normalize_str(text).replace("Σ", "σ")
        return self.pieces.findall(text.lower())

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[bytes, str]]:
        """For each text, its ids as little-endian unsigned 32-bit integers, and their decoding."""
        split = [self.split(t) for t in texts]
        self.learn({p for pieces in split for p in pieces})
        for pieces in split:
            found = [self.known[p] for p in pieces]
            yield b"".join([x for x, _ in found]), " ".join([x for _, x in found])


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordBpe:
    """Built once in each Python worker."""
    return WordBpe(definition)


def _encode(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(definition)
    for batch in portions(batches):
        ids, decoded = zip(*tokenizer.encode(t or "" for t in batch["text"].to_pylist())) if len(batch) else ((), ())
        columns = [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]
        yield pa.record_batch(columns, names=["doc_id", "token_ids", "decoded"])


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text and decode it again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer_file`` is read
    by the calling process and sent to the tasks.  Returns one row per input row: ``doc_id``,
    ``n_tokens``, ``token_ids`` (little-endian unsigned 32-bit integers, the form that training
    shards hold) and ``decoded`` (token strings joined by spaces).  A null text counts as empty and
    has no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    made = f"doc_id {dict(docs.dtypes)['doc_id']}, token_ids binary, decoded string"
    encoded = docs.select("doc_id", "text").mapInArrow(lambda batches: _encode(batches, definition), made)
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "decoded"
    )


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the encoding and the decoding of every document."""
    encoded = encode_texts(table(spark, folder, "documents"), default_tokenizer())
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
