"""Packing tokenised documents into training sequences of even attention cost.

A sequence of n tokens that holds one long document costs more than one that holds many short ones, because attention
grows with the square of each document's length. Every document gets a linear plus quadratic cost, and documents are
dealt in descending length to the cheapest sequence that still has room. What fits nowhere whole is cut.

Each task packs its own documents, a bounded block of tokens at a time, so nothing is shuffled. Sequences are full:
what a task has left at its end fills sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .word_ids import word_ids

_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


@dataclass(frozen=True)
class Piece:
    """Tokens ``start`` to ``start + length`` of a document; ``ids`` holds all of the document's ids."""

    doc_id: int | None
    ids: memoryview
    start: int
    length: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return Piece(self.doc_id, self.ids, self.start, n), Piece(self.doc_id, self.ids, self.start + n, self.length - n)


def attention_cost(length: int, width: int) -> int:
    """Cost of ``length`` tokens that attend to each other, in units of one token's attention to another.

    For a layer of the given width the matrix products cost 6 * width times as much a token.
    """
    return 6 * width * length + length * length


def deal(pieces: Iterable[Piece], rooms: list[int], width: int) -> list[list[Piece]]:
    """Put all pieces into sequences with the given rooms, which they fill exactly.

    The longest piece goes first, each to the cheapest sequence with room for all of it. A piece that no sequence can
    take whole is cut to fill the one with the most room, and its rest waits its turn by length.
    """
    room = np.array(rooms, dtype=np.int64)
    cost = np.zeros(len(rooms), dtype=np.int64)
    never = np.iinfo(np.int64).max
    held: list[list[Piece]] = [[] for _ in rooms]
    order = 0
    waiting = []
    for p in pieces:
        waiting.append((-p.length, order, p))
        order += 1
    heapq.heapify(waiting)
    while waiting:
        _, _, piece = heapq.heappop(waiting)
        open_costs = np.where(room >= piece.length, cost, never)
        to = int(open_costs.argmin())
        if open_costs[to] == never:
            to = int(room.argmax())
            piece, rest = piece.cut(int(room[to]))
            heapq.heappush(waiting, (-rest.length, order, rest))
            order += 1
        held[to].append(piece)
        room[to] -= piece.length
        cost[to] += attention_cost(piece.length, width)
    return held


def powers_of_two(n: int) -> list[int]:
    """The powers of two that add up to ``n``, largest first."""
    return [1 << k for k in range(n.bit_length() - 1, -1, -1) if n >> k & 1]


def pack(docs: Iterable[tuple[int | None, bytes]], capacity: int, width: int, block: int) -> Iterator[list[Piece]]:
    """Sequences of pieces for documents given as (id, little-endian 32-bit token ids).

    ``block`` is the number of full sequences dealt together; the shortest documents beyond them wait for the next
    block. Parts of a document as long as a whole sequence get one of their own.
    """
    waiting: list[Piece] = []
    tokens = 0

    def flush(last: bool) -> Iterator[list[Piece]]:
        nonlocal waiting, tokens
        full, rest = divmod(tokens, capacity)
        kept: list[Piece] = []
        if rest and not last:
            waiting.sort(key=lambda p: p.length)
            k = held = 0
            while held < rest:
                held += waiting[k].length
                k += 1
            kept, waiting = waiting[:k], waiting[k:]
            if held > rest:
                kept[-1], back = kept[-1].cut(kept[-1].length - (held - rest))
                waiting.append(back)
        yield from deal(waiting, [capacity] * full + (powers_of_two(rest) if last else []), width)
        waiting, tokens = kept, 0 if last else rest

    for doc_id, ids in docs:
        piece = Piece(doc_id, memoryview(ids), 0, len(ids) // 4)
        while piece.length >= capacity:
            whole, piece = piece.cut(capacity)
            yield [whole]
        if piece.length:
            waiting.append(piece)
            tokens += piece.length
        if tokens >= block * capacity:
            yield from flush(last=False)
    yield from flush(last=True)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    width: int = 2048,
    block: int = 256,
    with_ids: bool = False,
) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    A document is its text's ids and then ``end_id``; a null or empty text is the end id alone. Returns a row for each
    piece: the document, where the piece starts in it, its length, a checksum of its ids, the document's tokens, the
    sequence and the piece's place there. ``with_ids`` adds the ids themselves. Documents may repeat or lack an id:
    each row is packed by itself. An empty table gives no rows.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_file, blanks_count=False)
        end = np.array([end_id], dtype="<u4").tobytes()
        texts = (x for b in batches for x in zip(b.column(0).to_pylist(), b.column(1), strict=True))
        sequences = pack(((i, encoder.encode(t.as_py()) + end) for i, t in texts), capacity, width, block)
        first = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        for n, pieces in enumerate(sequences, first):
            offset = 0
            for p in pieces:
                ids = p.ids[4 * p.start : 4 * (p.start + p.length)]
                row = (p.doc_id, p.start, p.length, crc32(ids), len(p.ids) // 4, n, offset)
                rows.append((*row, np.frombuffer(ids, "<u4").astype("i4")) if with_ids else row)
                offset += p.length
            if len(rows) >= 5000:
                yield _batch(rows, with_ids)
                rows = []
        if rows:
            yield _batch(rows, with_ids)

    schema = _SCHEMA + (", ids array<int>" if with_ids else "")
    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(packed, schema)


def _batch(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    names = [c.split()[0] for c in _SCHEMA.split(", ")]
    columns = list(zip(*rows, strict=True))
    arrays = [pa.array(c, pa.int64()) for c in columns[: len(names)]]
    if with_ids:
        return pa.RecordBatch.from_arrays([*arrays, pa.array(columns[-1], pa.list_(pa.int32()))], [*names, "ids"])
    return pa.RecordBatch.from_arrays(arrays, names)
