"""SentencePiece encoding and decoding by a weighted finite-state transducer.

Three machines are composed with each input: the normaliser (a leading blank, and blanks as a visible mark), the pieces
(a trie whose paths read characters and write a piece, with the bytes of a character as the way around it), and the
neighbours, which give a pair of pieces infinite weight if merging would not have left the two side by side. In the
tropical semiring the shortest path through the result is the model's own segmentation.

A byte-pair model merges best pair first, so its result is no plain sum of piece scores; the pair weights carry it. No
piece reaches from a letter into the blank after it, so the input is cut there and each distinct part is solved once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame

_BLANK = "▁"
_PART = re.compile("▁*[^▁]+|▁+")
_LONGEST_KEPT = 64


class PieceTransducer:
    """The composed machine for one model file; ``keep`` bounds the parts whose solution is remembered."""

    def __init__(self, model_file: str, keep: int = 1_000_000) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self._bytes = {}
        self._pieces: dict[str, int] = {}
        self._surface: list[str | int] = []  # a piece's text, or the byte it stands for
        self._score = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            self._score.append(model.get_score(i))
            if model.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
                self._surface.append(int(piece[3:5], 16))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self._surface.append("")
            else:
                self._pieces[piece] = i
                self._surface.append(piece)
        self._trie: dict = {}
        for piece, i in self._pieces.items():
            node = self._trie
            for c in piece:
                node = node.setdefault(c, {})
            node[""] = i
        self._keep = keep
        self._known: dict[str, bytes] = {}
        self._neighbours = lru_cache(maxsize=2_000_000)(self._left_apart)

    def _left_apart(self, a: int, b: int) -> bool:
        """Whether merging the text of pieces ``a`` and ``b`` ends with just these two."""
        parts = list(self._surface[a] + self._surface[b])
        while len(parts) > 1:
            merged = [(-self._score[i], k) for k in range(len(parts) - 1) if (i := self._pieces.get(parts[k] + parts[k + 1])) is not None]
            if not merged:
                break
            k = min(merged)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts == [self._surface[a], self._surface[b]]

    def _shortest_path(self, part: str) -> list[int]:
        """Pieces of the least-weight path that reads all of ``part``.

        Every piece weighs one and a forbidden pair is infinitely heavy. What is before a place has one segmentation
        only, so one arriving piece a place is enough; -1 stands for bytes, next to which any piece may stand.
        """
        size = len(part)
        weight = [0] + [size + 1] * size
        arrived: list[tuple[int, int]] = [(-1, 0)] * (size + 1)  # piece, and where it starts
        for start in range(size):
            if weight[start] > size:
                continue
            last, node, at = arrived[start][0], self._trie, start
            while at < size and (node := node.get(part[at])) is not None:
                at += 1
                piece = node.get("")
                if piece is not None and weight[start] + 1 < weight[at] and (last < 0 or self._neighbours(last, piece)):
                    weight[at], arrived[at] = weight[start] + 1, (piece, start)
            if part[start] not in self._pieces and weight[start] + 1 < weight[start + 1]:
                weight[start + 1], arrived[start + 1] = weight[start] + 1, (-1, start)
        path: list[int] = []
        at = size
        while at:
            piece, start = arrived[at]
            path += [piece] if piece >= 0 else [self._bytes[x] for x in reversed(part[start].encode())]
            at = start
        return path[::-1]

    def _solve(self, part: str) -> bytes:
        found = self._known.get(part)
        if found is None:
            found = array("I", self._shortest_path(part)).tobytes()
            if len(part) <= _LONGEST_KEPT:
                if len(self._known) >= self._keep:
                    self._known.clear()
                self._known[part] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit piece ids of ``text``; a null or empty text has none."""
        if not text:
            return b""
        parts = _PART.findall(_BLANK + text.replace(" ", _BLANK))
        try:
            return b"".join(map(self._known.__getitem__, parts))
        except KeyError:
            return b"".join(map(self._solve, parts))

    def decode(self, ids: bytes) -> str:
        """The text of piece ids. Bytes that are no UTF-8 become replacement characters."""
        surfaces = [self._surface[i] for i in array("I", ids)]
        if any(map(int.__instancecheck__, surfaces)):
            joined = b"".join([bytes((x,)) if isinstance(x, int) else x.encode() for x in surfaces]).decode(errors="replace")
        else:
            joined = "".join(surfaces)
        return joined.replace(_BLANK, " ").removeprefix(" ")


@lru_cache(maxsize=2)
def transducer(model_file: str) -> PieceTransducer:
    """This process's machine for a model file; what it has solved lasts from one task to the next."""
    return PieceTransducer(model_file)


def encode_pieces(docs: DataFrame, model_file: str, with_ids: bool = False) -> DataFrame:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) and decode it again.

    Returns for each row ``doc_id``, ``n_pieces``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers)
    and ``restored``, whether decoding gives the text back; it does not for texts that hold the mark for blanks
    themselves. ``with_ids`` adds the ids. A null text counts as empty and has no pieces.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model_file)
        for b in batches:
            texts = [t.as_py() or "" for t in b.column(1)]
            ids = [machine.encode(t) for t in texts]
            columns = {
                "doc_id": b.column(0),
                "n_pieces": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_crc32": pa.array(map(crc32, ids), pa.int64()),
                "restored": pa.array([machine.decode(x) == t for x, t in zip(ids, texts, strict=True)], pa.bool_()),
            }
            if with_ids:
                columns["ids"] = pa.array([array("I", x) for x in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, n_pieces bigint, ids_crc32 bigint, restored boolean" + (", ids array<int>" if with_ids else "")
    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(encoded, schema)
