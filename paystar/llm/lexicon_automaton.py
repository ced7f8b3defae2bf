"""A Levenshtein automaton of every term of a lexicon at once.

The terms form a trie.  A state is the set of trie places that the letters read so far lead to, each
with the edits (a letter too many, too few or another one) that it took.  Such sets are numbered once,
so that reading a letter is a look-up in a table and all words of a text are read side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

#: Terms of fewer letters are not looked for with an edit: too many ordinary words are one edit away.
LEAST_LETTERS_TO_EDIT = 5

State = frozenset[tuple[int, int]]


@dataclass(frozen=True)
class LexiconAutomaton:
    """Table of moves and, for each state, what has been found there.

    With n terms a find is numbered 1 + term if it took an edit, 1 + n + term if not; 0 is none.
    ``begun`` holds finds for a word that
    begins with a term as it is, ``ended`` those for a word that ends here, edited terms included.
    """

    kinds: np.ndarray
    moves: np.ndarray
    begun: np.ndarray
    ended: np.ndarray

    def read(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The find for each word, given by its place in ``codes``; terms spelt exactly go first, then longer ones."""
        found = np.zeros(len(starts), np.int32)
        words, at, state = np.arange(len(starts)), starts.copy(), np.ones(len(starts), np.int32)
        while len(words):
            state = self.moves[state, self.kinds[np.minimum(codes[at], len(self.kinds) - 1)]]
            at = at + 1
            over = at == ends[words]
            np.maximum.at(found, words, self.begun[state])
            np.maximum.at(found, words[over], self.ended[state[over]])
            on = ~over & (state > 0)
            words, at, state = words[on], at[on], state[on]
        return found


def order_terms(terms: Iterable[str]) -> list[str]:
    """Terms in the order that :func:`build_automaton` numbers them: shorter ones first."""
    return sorted({t for t in terms if t}, key=lambda t: (len(t), t))


def build_automaton(terms: Sequence[str], edits: int = 1) -> LexiconAutomaton:
    """The automaton of ``terms``, which come from :func:`order_terms`, with at most ``edits`` edits."""
    trie: list[dict[str, int]] = [{}]
    term_at: dict[int, int] = {}
    for number, term in enumerate(terms):
        node = 0
        for letter in term:
            if letter not in trie[node]:
                trie[node][letter] = len(trie)
                trie.append({})
            node = trie[node][letter]
        term_at[node] = number
    alphabet = sorted({letter for term in terms for letter in term})
    kind = {letter: i + 1 for i, letter in enumerate(alphabet)}
    kinds = np.zeros(ord(alphabet[-1]) + 2 if alphabet else 1, np.int32)  # the last one stands for all beyond
    kinds[[ord(letter) for letter in alphabet]] = range(1, len(alphabet) + 1)

    def reach(places: Iterable[tuple[int, int]]) -> State:
        """Add places reached by skipping letters of a term; keep each place with its fewest edits."""
        least: dict[int, int] = {}
        open_places = sorted(places, key=lambda p: p[1])
        for node, used in open_places:
            if used < least.get(node, edits + 1):
                least[node] = used
                open_places.extend((child, used + 1) for child in trie[node].values())
        return frozenset(least.items())

    def after(state: State, letter: str | None) -> State:
        places = []
        for node, used in state:
            places.append((node, used + 1))
            places.extend((child, used + (step != letter)) for step, child in trie[node].items())
        return reach(places)

    numbers: dict[State, int] = {frozenset(): 0, (first := reach([(0, 0)])): 1}
    rows, queue = [np.zeros(len(alphabet) + 1, np.int32)], [first]
    for state in queue:
        row = np.zeros(len(alphabet) + 1, np.int32)
        steps = {step for node, _ in state for step in trie[node]}
        for letter in [None, *sorted(steps)]:
            following = after(state, letter)
            if following not in numbers:
                numbers[following] = len(numbers)
                queue.append(following)
            if letter is None:
                row[:] = numbers[following]
            else:
                row[kind[letter]] = numbers[following]
        rows.append(row)

    begun, ended = np.zeros(len(numbers), np.int32), np.zeros(len(numbers), np.int32)
    for state, number in numbers.items():
        hits = [(term_at[node], used) for node, used in state if node in term_at]
        exact = [_find(len(terms), term, True) for term, used in hits if not used]
        near = [_find(len(terms), term, False) for term, used in hits if used and len(terms[term]) >= LEAST_LETTERS_TO_EDIT]
        begun[number] = max(exact, default=0)
        ended[number] = max(exact + near, default=0)
    return LexiconAutomaton(kinds, np.array(rows), begun, ended)


def _find(terms: int, term: int, exact: bool) -> int:
    return 1 + term + terms * exact
