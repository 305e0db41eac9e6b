"""Fill-in-the-middle texts: some documents are cut into prefix, middle and suffix, and put in another order.

Cuts fall between units: a word with the white space before it, or white space at a text's end. So a unit ends wherever
white space follows another character, and where the text ends.

Corpora repeat passages, so units are counted by chunks. A rolling hash over the bytes says where chunks end, which gives
equal passages equal chunks whatever stands before them. What a chunk holds (its unit ends, its number of characters, and
whether it begins and ends with white space) is remembered under its whole content and never worked out twice. Adding up
the chunks of a text gives its number of units and the chunk that holds a cut.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_WINDOW = 32  # bytes that the rolling hash sees
_CHUNK_BITS = 9  # a chunk ends after 512 bytes on average
_MIX = np.random.default_rng(42).integers(0, 1 << 32, 256, dtype=np.uint32)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def chunk_ends(data: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """Where chunks of ``data`` (bytes) end by the rolling hash of the bytes before."""
    found = [np.empty(0, np.int64)]
    for start in range(0, len(data), block):
        first = max(0, start - _WINDOW + 1)
        rolled = _MIX[data[first : start + block]]
        for reach in (1, 2, 4, 8, 16):  # each step doubles the bytes that a hash covers
            rolled[reach:] += rolled[:-reach] << np.uint32(reach)
        ends = np.flatnonzero(rolled[start - first :] >> np.uint32(32 - _CHUNK_BITS) == 0) + start + 1
        found.append(ends)
    return np.concatenate(found)


class Chunk(NamedTuple):
    """``ends``: characters before each unit end inside the chunk, not counting one at its very start or end."""

    ends: np.ndarray
    characters: int
    begins_blank: bool
    ends_blank: bool


def _summary(content: bytes) -> Chunk:
    data = np.frombuffer(content, np.uint8)
    blank = _BLANK[data]
    characters = np.cumsum(data & 0xC0 != 0x80)  # all bytes but those that continue a character
    ends = characters[np.flatnonzero(blank[1:] & ~blank[:-1])]
    return Chunk(ends.astype(np.uint32), int(characters[-1]), bool(blank[0]), bool(blank[-1]))


class UnitCounter:
    """Counts units and finds cuts. ``keep_bytes`` bounds the chunks remembered; beyond it the memory starts anew."""

    def __init__(self, keep_bytes: int = 64 << 20) -> None:
        self._known: dict[bytes, Chunk] = {}
        self._keep, self._held = keep_bytes, 0

    def chunk(self, content: bytes) -> Chunk:
        found = self._known.get(content)
        if found is None:
            found = _summary(content)
            if self._held > self._keep:
                self._known.clear()
                self._held = 0
            self._known[content] = found
            self._held += 2 * len(content) + 300
        return found

    def cuts(self, chunks: list[Chunk], numbers: tuple[int, int]) -> tuple[int, int, int]:
        """Units of a text given as chunks, and the characters before its two cuts.

        The cuts stand after as many units as ``numbers`` leave when divided by the units plus one, the smaller first.
        """
        if not chunks:
            return 0, 0, 0
        joints = [False, *(b.begins_blank and not a.ends_blank for a, b in zip(chunks, chunks[1:]))]
        units = sum(len(c.ends) for c in chunks) + sum(joints) + 1
        wanted = sorted(x % (units + 1) for x in numbers)
        places: list[int] = []
        seen = characters = 0
        for chunk, joint in zip(chunks, joints, strict=True):
            while len(places) < 2 and wanted[len(places)] <= seen + joint + len(chunk.ends):
                within = wanted[len(places)] - seen - joint
                if wanted[len(places)] == 0:
                    places.append(0)
                else:
                    places.append(characters + (int(chunk.ends[within - 1]) if within > 0 else 0))
            seen += joint + len(chunk.ends)
            characters += chunk.characters
        places += [characters] * (2 - len(places))
        return units, places[0], places[1]

    def texts(self, texts: pa.Array, numbers: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """``cuts`` of each text; a null one counts as empty."""
        texts = texts.cast(pa.large_string())
        _, offsets, content = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        ends = chunk_ends(data)
        own = np.searchsorted(ends, np.c_[bounds[:-1] + _WINDOW, bounds[1:]])  # the hash then saw no other text
        out = []
        for k, (first, last) in enumerate(own):
            edges = [int(bounds[k]), *ends[first:last].tolist(), int(bounds[k + 1])]
            out.append(self.cuts([self.chunk(data[a:b].tobytes()) for a, b in zip(edges, edges[1:]) if a < b], numbers[k]))
        return out


_counter = UnitCounter()  # lasts from one task of a Python process to the next


def _cuts(text: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    found = _counter.texts(text, list(zip(one.to_pylist(), two.to_pylist(), strict=True)))
    columns = zip(*found, strict=True) if found else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], _CUTS.names)


_CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")])
#: Units of each text and the characters before the two cuts that two numbers choose.
unit_cuts = F.arrow_udf(_cuts, _CUTS)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) as a training text, with its middle moved to the end or as it is.

    Returns ``doc_id``; ``n``, the text's units; ``form``; ``prefix_chars`` and ``middle_chars``; and ``output``. About
    ``percent`` of the texts are cut. Their form is ``spm`` (suffix, prefix, middle) for ``suffix_first_percent`` of
    them, else ``psm`` (prefix, suffix, middle). Others are ``plain``: output equals the text, and the two lengths are
    null. Empty texts and those that spell out a marker are always plain. A null text counts as empty.

    Everything is drawn from a hash of ``seed`` and the document id, so repeated rows come out equal. Rows without an id
    draw as one document of an empty id.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(draw, 8 * k + 1, 8), 16, 10).cast("bigint").alias(f"h{k + 1}") for k in range(4)]
    drawn = docs.select(docs["doc_id"].alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"), *numbers)
    text = F.col("text")
    whole = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (F.col("h3") % 100 >= percent)
    form = F.when(whole, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = drawn.select("doc_id", "text", form.alias("form"), unit_cuts("text", "h1", "h2").alias("cuts")).select("doc_id", "text", "form", "cuts.*")

    first, second = F.col("first").cast("int"), F.col("second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, second + 1, F.length(text)))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    form, moved = F.col("form"), F.col("form") != "plain"
    return cut.select(
        "doc_id",
        "n",
        "form",
        F.when(moved, F.col("first")).alias("prefix_chars"),
        F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"),
        F.when(form == "psm", F.concat(prefix, suffix, middle)).when(form == "spm", F.concat(suffix, prefix, middle)).otherwise(text).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))
