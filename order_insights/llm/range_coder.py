"""An adaptive range coder for token ids that codes many independent blocks side by side.

Three models share the range of the next id. Order 2 and order 1 each name one id: what followed the last two ids, and the
last one, before. How often such guesses came true, by how sure they were, sets their shares. Order 0 gives every id of the
block a share by how often it came so far. The coder narrows its range to the share of the id that came.

A block starts with the list of its different ids, in ascending order, and with empty models, so blocks need no other to be
read. All blocks of a group advance together, one id a step, as numpy lanes. Guesses are learned at every step; counts and
the worth of guesses at growing intervals, so that finding the id of a share takes one look-up.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

IDS = 1 << 16  # ids must be below this
_LANES = 1024  # most blocks in a group
_SLOTS = 10  # bits of a context's slot
_BITS = 3  # bits of a guess's confidence
_SURE = (1 << _BITS) - 1
_WORD = float(1 << 16)
_LOW = float(1 << 32)  # a range of up to 48 bits moves on by a word of 16 when it gets as narrow as this


def _contexts(last: np.ndarray, one_before: np.ndarray) -> np.ndarray:
    """Slots of the last two numbers and of the last one."""
    slots = np.empty((*last.shape[:-1], 2, last.shape[-1]), np.int64)
    slots[..., 0, :] = one_before * 40503 + last * 2654435761 >> 12
    slots[..., 1, :] = last
    slots &= (1 << _SLOTS) - 1
    return slots


def _intervals(steps: int) -> list[tuple[int, int]]:
    """Spans of steps over which counts stay as they are."""
    ends = [0]
    while ends[-1] < steps:
        ends.append(min(steps, ends[-1] + max(16, ends[-1] // 4)))
    return list(pairwise(ends))


class _Models:
    """What each lane expects next. All lanes have room for the numbers, places in the lists of ids, that any of them uses."""

    def __init__(self, listed: np.ndarray) -> None:
        lanes, most = len(listed), int(listed.max())
        self.base = np.arange(lanes) * most
        self.counts = (np.arange(most) < listed[:, None]).astype(np.int32)
        self.said = np.zeros(2 * lanes << _SLOTS, np.min_scalar_type(most << _BITS))  # the number a slot names, and in the last bits how sure it is
        self.slot = np.arange(2 * lanes).reshape(2, lanes) << _SLOTS
        self.row = np.arange(2 * lanes).reshape(2, lanes) * (_SURE + 1)
        sure = np.tile(np.arange(_SURE + 1.0), 2 * lanes)
        self.right, self.wrong = sure / 2, np.full(len(sure), 0.7)
        self.none = sure == 0

    def refresh(self) -> None:
        """Set all shares by what was counted."""
        upto = np.cumsum(self.counts, axis=1, dtype=np.int32)
        self.total = upto[:, -1].astype(float)
        self.start, self.size = (upto - self.counts).ravel().astype("u2"), self.counts.ravel().astype("u2")
        odds = np.minimum(self.right / self.wrong, 100).reshape(2, len(self.total), -1)
        self.worth = np.floor(odds * self.total[:, None]).ravel()
        self.worth[self.none] = 0

    def count(self, numbers: np.ndarray, rows: np.ndarray, right: np.ndarray) -> None:
        self.counts += np.bincount((self.base + numbers).ravel(), minlength=self.counts.size).reshape(self.counts.shape)
        true = np.bincount(rows[right], minlength=len(self.right))
        self.right += true
        self.wrong += np.bincount(rows.ravel(), minlength=len(self.right)) - true

    def learn(self, at: np.ndarray, said: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Keep what came as the next guess, surer if it was the last one too. Returns which guesses were right."""
        right = said >> _BITS == numbers
        self.said[at] = (numbers << _BITS) + 1 + np.minimum(said & _SURE, _SURE - 1) * right
        return right

    def shares(self, said: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers that order 2 and order 1 name, their shares beside the counts, and where their worth is kept."""
        rows = self.row + (said & _SURE)
        guesses, shares = said >> _BITS, self.worth.take(rows)
        shares[..., 1, :] *= guesses[..., 0, :] != guesses[..., 1, :]
        return guesses, shares, rows


def _pack_list(ids: np.ndarray) -> bytes:
    """Ascending ids: their number, their low bits, and their high bits as steps of a staircase."""
    low = (IDS // len(ids)).bit_length() - 1
    stairs = np.zeros((IDS >> low) + len(ids), np.uint8)
    stairs[(ids >> low) + np.arange(len(ids))] = 1
    bits = (ids[:, None] >> np.arange(low) & 1).astype(np.uint8).ravel()
    return len(ids).to_bytes(2, "little") + np.packbits(np.concatenate([bits, stairs])).tobytes()


def _unpack_list(coded: bytes) -> tuple[np.ndarray, int]:
    """The ids that ``_pack_list`` packed, and how many bytes they took."""
    n = int.from_bytes(coded[:2], "little")
    low = (IDS // n).bit_length() - 1
    size = n * low + (IDS >> low) + n
    bits = np.unpackbits(np.frombuffer(coded, np.uint8, (size + 7) // 8, 2), count=size)
    high = np.flatnonzero(bits[n * low :])[:n] - np.arange(n)
    return (high << low) + bits[: n * low].reshape(n, low) @ (1 << np.arange(low)), 2 + (size + 7) // 8


def _encode(blocks: list[np.ndarray]) -> list[bytes]:
    """Code blocks that are not empty."""
    sizes = np.array([len(b) for b in blocks])
    rows = np.zeros((len(blocks), sizes.max()), "u2")
    lists = []
    for lane, block in enumerate(blocks):
        there = np.zeros(IDS, bool)
        there[block] = True
        lists.append(np.flatnonzero(there))
        place = np.empty(IDS, "u2")
        place[lists[-1]] = np.arange(len(lists[-1]))
        rows[lane, : sizes[lane]] = place[block]
    numbers = rows.T.astype(np.int64, order="C")
    models = _Models(np.array([len(x) for x in lists]))
    low, width = np.zeros(len(blocks)), np.full(len(blocks), _LOW * _WORD)
    words = np.zeros((2 * len(numbers) + 4, len(blocks)), np.int32)
    at, ends, last = np.zeros((3, len(blocks)), np.int64)
    before = np.concatenate([np.zeros((2, len(blocks)), np.int64), numbers])
    stops = set(sizes.tolist())
    for begin, end in _intervals(len(numbers)):
        now, said = numbers[begin:end], np.empty((end - begin, 2, len(blocks)), models.said.dtype)
        right = np.empty(said.shape, bool)
        slots = models.slot + _contexts(before[begin + 1 : end + 1], before[begin:end])
        for k, slot in enumerate(slots):
            said[k] = models.said.take(slot)
            right[k] = models.learn(slot, said[k], now[k])
        models.refresh()
        _, shares, rows = models.shares(said)
        hit, place = right & (shares > 0), models.base + now
        both = shares[:, 0] + shares[:, 1]
        starts = np.where(hit[:, 0], 0, np.where(hit[:, 1], shares[:, 0], both + models.start.take(place)))
        parts = np.where(hit[:, 0], shares[:, 0], np.where(hit[:, 1], shares[:, 1], models.size.take(place)))
        for t, start, size, total in zip(range(begin, end), starts, parts, models.total + both, strict=True):
            unit = np.floor(width / total)
            low += unit * start
            width = unit * size
            while len(lanes := np.flatnonzero(width <= _LOW)):
                word = np.floor(low[lanes] / _LOW)  # can exceed a word by one bit, which is carried at the end
                words[at[lanes], lanes] = word
                at[lanes] += 1
                low[lanes] = (low[lanes] - word * _LOW) * _WORD
                width[lanes] *= _WORD
            if t + 1 in stops:  # what these lanes write from here on is dropped
                done = np.flatnonzero(sizes == t + 1)
                ends[done], last[done] = at[done], np.ceil(low[done] / _LOW)  # in the range, with only zeros after it
        models.count(now, rows, right)
    words = words[: ends.max() + 1].T.copy()
    words[np.arange(words.shape[1]) > ends[:, None]] = 0
    words[np.arange(len(blocks)), ends] = last
    while (carry := words >> 16).any():
        words &= 0xFFFF
        words[:, :-1] += carry[:, 1:]
    return [_pack_list(ids) + w[: n + 1].astype("<u2").tobytes() for ids, w, n in zip(lists, words, ends, strict=True)]


def _decode(coded: list[bytes], sizes: np.ndarray) -> list[np.ndarray]:
    lists, taken = zip(*map(_unpack_list, coded), strict=True)
    words = np.zeros((len(coded), max(map(len, coded)) // 2 + 4))
    for lane, (block, n) in enumerate(zip(coded, taken, strict=True)):
        words[lane, : (len(block) - n) // 2] = np.frombuffer(block, "<u2", offset=n)
    words = words.T.copy()
    models = _Models(np.array([len(x) for x in lists]))
    code, width = (words[0] * _WORD + words[1]) * _WORD + words[2], np.full(len(coded), _LOW * _WORD)
    at = np.full(len(coded), 3)
    numbers = np.zeros((sizes.max() + 2, len(coded)), np.int64)  # two more in front
    stops = set(sizes.tolist())
    every = np.tile(np.arange(models.counts.shape[1], dtype="u2"), len(coded))
    for begin, end in _intervals(sizes.max()):
        models.refresh()
        holder = np.repeat(every, models.size)  # which number has each share of the counts
        first = np.cumsum(models.total) - models.total
        seen = []
        for t in range(begin, end):
            if t in stops:  # zeros keep these lanes going
                code[sizes == t], at[sizes == t] = 0, len(words)
            slot = models.slot + _contexts(numbers[t + 1], numbers[t])
            said = models.said.take(slot)
            guesses, shares, rows = models.shares(said)
            both = shares[0] + shares[1]
            total = models.total + both
            unit = np.floor(width / total)
            v = np.minimum(np.floor(code / unit), total - 1)
            one, missed = v < shares[0], v >= both
            number = holder.take((first + np.maximum(v - both, 0)).astype(np.int64))
            place = models.base + number
            start = np.where(missed, both + models.start.take(place), np.where(one, 0, shares[0]))
            size = np.where(missed, models.size.take(place), np.where(one, shares[0], shares[1]))
            now = numbers[t + 2] = np.where(missed, number, np.where(one, guesses[0], guesses[1]))
            code -= unit * start
            width = unit * size
            while len(lanes := np.flatnonzero(width <= _LOW)):
                code[lanes] = code[lanes] * _WORD + words[np.minimum(at[lanes], len(words) - 1), lanes]
                at[lanes] += 1
                width[lanes] *= _WORD
            seen.append((now, rows, models.learn(slot, said, now)))
        models.count(*(np.stack(x) for x in zip(*seen, strict=True)))
    rows = numbers[2:].astype("u2").T.copy()
    return [ids[rows[lane, :n]].astype(np.int32) for lane, (ids, n) in enumerate(zip(lists, sizes, strict=True))]


def _groups(sizes: list[int]) -> list[np.ndarray]:
    """Places of the blocks that hold ids, in groups of about equal size."""
    filled = np.flatnonzero(sizes)
    return np.array_split(filled, -(-len(filled) // _LANES)) if len(filled) else []


def encode(blocks: list[np.ndarray]) -> list[bytes]:
    """Code each block of ids by itself. A block can have up to 32,767 ids."""
    if any(len(b) and (b.min() < 0 or b.max() >= IDS) for b in blocks):
        raise ValueError(f"ids must be from 0 to {IDS - 1}")
    if any(len(b) >= IDS // 2 for b in blocks):
        raise ValueError(f"a block can have up to {IDS // 2 - 1} ids")
    coded = [b""] * len(blocks)
    for group in _groups([len(b) for b in blocks]):
        for k, block in zip(group, _encode([blocks[k] for k in group]), strict=True):
            coded[k] = block
    return coded


def decode(coded: list[bytes], sizes: list[int]) -> list[np.ndarray]:
    """The ids of blocks that ``encode`` made; ``sizes`` are their numbers of ids."""
    out = [np.empty(0, np.int32)] * len(coded)
    for group in _groups(sizes):
        for k, ids in zip(group, _decode([coded[k] for k in group], np.array(sizes)[group]), strict=True):
            out[k] = ids
    return out
