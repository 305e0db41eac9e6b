"""Token ids of whole texts from a tokenizer file, one blank-separated word at a time.

Both kinds of vocabulary used here never let a token reach from a word into the blank after it, so the ids of a text
are the ids of its words in a row. Words repeat, so a bounded cache saves most of the encoding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from itertools import chain, pairwise
from unicodedata import is_normalized

import numpy as np

#: Characters that one library counts as blanks and another does not; texts holding them are encoded whole.
_DISPUTED_BLANKS = re.compile("[\x1c-\x1f\x85\u180e\u200b\ufeff]")
_WORD_WITH_BLANKS = re.compile(r"\s*\S+|\s+")
_LONGEST_KEPT = 64
_SIGMA = "\u03a3"  # its lower case depends on the letters around it in one library only
_SIGNS = ".,;:!?)]}\"*#$%&|"  # what may follow a plain word


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + k for k, b in enumerate(hidden)}


_LETTERS = _byte_letters()
_LETTER_CODES = np.array([_LETTERS[b] for b in range(256)], "<u2")
_BLANK, _LINE = chr(_LETTERS[32]), chr(_LETTERS[10])
_TOGETHER = 16  # words given to the model in one string


class WordIds:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``blanks_count`` says whether the vocabulary has tokens for white space (byte-level) or drops it (word ends).
    ``keep`` bounds the words remembered; the cache starts anew when it is full.
    """

    def __init__(self, tokenizer_file: str, blanks_count: bool, keep: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        self._letters_only = Tokenizer(self._model)  # neither normalises nor cuts
        vocabulary = self._tokenizer.get_vocab()
        self._starts = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that can begin a word with its blank or line end
        self._starts[[i for token, i in vocabulary.items() if token[0] == _BLANK or token == _LINE]] = True
        self._lower = not blanks_count
        self._words = _WORD_WITH_BLANKS.findall if blanks_count else str.split
        self._keep = keep
        self._known: dict[str, bytes] = {}
        self._led: dict[str, bytes] = {}  # ids of words with the blank or line end before them; blanks are left out here
        self._remember_signs()

    def _remember_signs(self) -> None:
        signs = [*_SIGNS, *(3 * x for x in _SIGNS), *(x + y for x in _SIGNS for y in _SIGNS)]
        self._known.update(zip(signs, self._encode(signs), strict=True))

    def _encode(self, texts: list[str]) -> Iterable[bytes]:
        return (array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _new(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        """Ids of words not met before. A word of letters, with signs after it or not, needs no normalising or cutting."""
        others = []
        for word in words:
            letters = word.rstrip(_SIGNS)
            signs = self._known.get(word[len(letters) :], None if len(letters) < len(word) else b"")
            plain = letters.lower() if self._lower else letters
            if signs is None or _SIGMA in letters or not plain.removeprefix(" ").isalpha() or not is_normalized("NFC", letters):
                others.append(word)
                continue
            tokens = self._model.tokenize(plain.encode().decode("latin-1").translate(_LETTERS))
            yield word, array("I", [t.id for t in tokens]).tobytes() + signs
        yield from zip(others, self._encode(others), strict=True)

    def _spelled(self, words: list[str]) -> Iterable[bytes]:
        """Ids of words of letters, each with the blank or line end before it.

        The model gets many in one string. No token reaches from one to the next if as many begin one as there are words.
        """
        strings = [f" {' '.join(words[k : k + _TOGETHER])}" for k in range(0, len(words), _TOGETHER)]
        codes = np.frombuffer("\0".join(strings).replace(" \n", "\n").encode(), np.uint8)
        ids = array("I")
        letters = _LETTER_CODES[codes].tobytes().decode("utf-16-le").split(chr(_LETTERS[0]))
        for e in self._letters_only.encode_batch_fast(letters, add_special_tokens=False):
            ids.extend(e.ids)
        starts = np.flatnonzero(self._starts[np.frombuffer(ids, "u4")])
        if len(starts) != len(words):
            return self._encode([w if w[0] == "\n" else f" {w}" for w in words])
        joined = ids.tobytes()
        return [joined[i:j] for i, j in pairwise([*(4 * starts).tolist(), len(joined)])]

    def _learn(self, words: Iterable[str]) -> None:
        """Remember words with what leads them, except where that may belong to a longer run of white space."""
        known, plain, signed, others = self._led, set(), [], []
        for word in words:
            if word.isalpha():
                plain.add(word)
                continue
            letters = word.rstrip(_SIGNS)
            signs = self._known.get(word[len(letters) :]) if len(letters) < len(word) else b""
            if signs is not None and letters.removeprefix("\n").isalpha():
                plain.add(letters)
                signed.append((word, letters, signs))
            elif (start := word.removeprefix("\n")) and not start[0].isspace() and not _DISPUTED_BLANKS.match(start):
                others.append(word)
        new = [w for w in plain if w not in known]
        if new:
            known.update(zip(new, self._spelled(new), strict=True))
        known.update([(word, known[letters] + signs) for word, letters, signs in signed])
        if others:
            known.update(zip(others, self._encode([w if w[0] == "\n" else f" {w}" for w in others]), strict=True))

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text. Texts given together learn their new words together, which is faster."""
        if self._lower:
            return [self._by_piece(t) if t else b"" for t in texts]
        if len(self._led) > self._keep:
            self._led.clear()
        known = self._led
        cut = [f"\n{t}".replace("\n", " \n").split(" ")[1:] if t else [] for t in texts]
        new = set(chain.from_iterable(cut)).difference(known)
        self._learn(new)
        out = []
        for text, words in zip(texts, cut, strict=True):
            try:
                out.append(b"".join(map(known.__getitem__, words))[4:])  # without the line end put in front
            except KeyError:
                out.append(self._by_piece(text))
        for word in new:
            if len(word) > _LONGEST_KEPT:
                known.pop(word, None)
        return out

    def _by_piece(self, text: str) -> bytes:
        if _DISPUTED_BLANKS.search(text):
            return next(iter(self._encode([text])))
        words = self._words(text)
        try:
            return b"".join(map(self._known.__getitem__, words))
        except KeyError:
            pass
        if len(self._known) > self._keep:
            self._known.clear()
            self._remember_signs()
        new = [w for w in set(words) if w not in self._known]
        found = dict(self._new(new))
        self._known.update((w, ids) for w, ids in found.items() if len(w) <= _LONGEST_KEPT)
        known = self._known
        return b"".join([known[w] if w in known else found[w] for w in words])

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; a null text has none."""
        return self.encode_all([text])[0]


_loaded: dict[tuple[str, bool], WordIds] = {}


def word_ids(tokenizer_file: str, blanks_count: bool) -> WordIds:
    """This process's encoder for a tokenizer file; its cache lasts from one task to the next."""
    key = (tokenizer_file, blanks_count)
    if key not in _loaded:
        _loaded[key] = WordIds(tokenizer_file, blanks_count)
    return _loaded[key]
