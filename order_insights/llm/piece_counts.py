"""Token counts by greedy longest match, in one pass over each word and without building the pieces.

The vocabulary is a trie. Each of its nodes knows how many pieces are final once the next byte does not fit (those that
longest match cuts from the front of what was read), and at which node matching goes on with the rest. A word's count
is then a sum of such numbers along the way, in time linear in its length.
"""

from __future__ import annotations

import base64
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

_WORD = re.compile(rb"\s?\S+|\s")
_LONGEST_KEPT = 64


class PieceCounter:
    """Counts the pieces of words; ``vocabulary`` must hold every single byte, so each word can be matched."""

    def __init__(self, vocabulary: Iterable[bytes], keep: int = 1_000_000) -> None:
        self._next: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in vocabulary:
            node = 0
            for c in piece:
                if c not in self._next[node]:
                    self._next[node][c] = len(self._next)
                    self._next.append({})
                    whole.append(False)
                node = self._next[node][c]
            whole[node] = True
        if not all(c in self._next[0] and whole[self._next[0][c]] for c in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        self._popped, self._rest = [0] * len(whole), [0] * len(whole)
        waiting = deque((node, 0, c) for c, node in self._next[0].items())
        while waiting:
            node, parent, c = waiting.popleft()
            if whole[node]:
                self._popped[node] = 1
            else:
                popped, rest = self._popped[parent], self._rest[parent]
                while c not in self._next[rest]:
                    popped, rest = popped + self._popped[rest], self._rest[rest]
                self._popped[node], self._rest[node] = popped, self._next[rest][c]
            waiting.extend((child, node, x) for x, child in self._next[node].items())
        self._keep = keep
        self._known: dict[bytes, int] = {}

    def match(self, word: bytes) -> int:
        """How many pieces greedy longest match cuts ``word`` into."""
        follow, popped, rest = self._next, self._popped, self._rest
        node = count = 0
        for c in word:
            while (to := follow[node].get(c)) is None:
                count += popped[node]
                node = rest[node]
            node = to
        while node:
            count += popped[node]
            node = rest[node]
        return count

    def _count(self, word: bytes) -> int:
        found = self._known.get(word)
        if found is None:
            found = self.match(word)
            if len(word) <= _LONGEST_KEPT:
                if len(self._known) >= self._keep:
                    self._known.clear()
                self._known[word] = found
        return found

    def count(self, text: str | None) -> tuple[int, int]:
        """Words and pieces of a text. A word takes the white space character before it; others stand alone."""
        words = _WORD.findall((text or "").encode())
        try:
            return len(words), sum(map(self._known.__getitem__, words))
        except KeyError:
            return len(words), sum(map(self._count, words))


def read_ranks(path: str) -> list[bytes]:
    """Pieces of a rank file: a line for each, in base64, with its rank."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@lru_cache(maxsize=2)
def counter(ranks_file: str) -> PieceCounter:
    """This process's automaton for a rank file; counts it has found last from one task to the next."""
    return PieceCounter(read_ranks(ranks_file))


def count_pieces(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_pieces`` of every whole text of ``docs`` (``doc_id``, ``text``).

    A null text counts as empty and has neither. Rows that repeat are counted like others.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = counter(ranks_file)
        for b in batches:
            counts = [automaton.count(t.as_py()) for t in b.column(1)]
            words, pieces = (pa.array([x[k] for x in counts], pa.int64()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([b.column(0), words, pieces], ["doc_id", "n_words", "n_pieces"])

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(counted, "doc_id bigint, n_words bigint, n_pieces bigint")
