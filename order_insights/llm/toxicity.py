"""Toxicity scores by a recurrent network with attention over words and their characters.

A text is read in overlapping windows of words. Each word enters as the sum of a vector of its own, if it is in the
learned vocabulary, and the mean vector of its character trigrams, so unknown spellings count too. The network reads a
window in both directions, attention pools its states, and the highest-scoring window decides for the document.

Labels are for whole documents, so training looks for the windows that earned them: first those with the words most
typical of toxic documents, later those that the half-trained network itself finds worst.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import gru
from .shared import few_of_each

_WORD = re.compile(r"\w+")
_TRIGRAMS = 4096
_LENGTH, _STEP = 32, 16  # words in a window, and from one window to the next
_SIDES = ("f", "b")
_SHRINK = 3e-5


def _trigram_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all words with a mark at either end, and where each word's begin."""
    marked = [b"<" + w.encode() + b">" for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    flat = np.frombuffer(b"".join(marked) + b"  ", np.uint8).astype(np.uint32)
    mixed = (flat[:-2] * 961 + flat[1:-1] * 31 + flat[2:]) * np.uint32(2654435761) >> np.uint32(20)
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    inside = np.ones(len(mixed), dtype=bool)
    inside[starts + sizes - 1] = inside[starts + sizes - 2] = False
    return mixed[inside].astype(np.int64), np.r_[0, np.cumsum(sizes - 2)[:-1]]


@dataclass
class ToxicityModel:
    """``words`` numbers the vocabulary; ``p`` holds the parameters; ``scale`` and ``shift`` turn scores into chances."""

    words: dict[str, int]
    p: gru.Parameters
    scale: float = 1.0
    shift: float = 0.0

    def vectors(self, words: list[str]) -> np.ndarray:
        """One input vector for each word, and a last row for an empty place."""
        size = self.p["chars"].shape[1]
        out = np.zeros((len(words) + 1, size), "f4")
        if words:
            rows, starts = _trigram_rows(words)
            counts = np.diff(np.r_[starts, len(rows)])
            out[:-1] = np.add.reduceat(self.p["chars"][rows], starts, axis=0) / counts[:, None]
            out[:-1] += self.p["words"][[self.words.get(w, 0) for w in words]]
        return out

    def project(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """What each word gives the gates and the state, for either direction."""
        width, out = self.p["f_state"].shape[0], []
        for side in _SIDES:
            projected = vectors @ self.p[f"{side}_in"] + self.p[f"{side}_bias"]
            projected[-1] = 0
            projected[-1, :width] = gru.HOLD
            out.append((np.ascontiguousarray(projected[:, : 2 * width]), np.ascontiguousarray(projected[:, 2 * width :])))
        return out

    def score(self, projected: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """A score for each window; ``ids`` (places x windows) number rows of ``projected``, the last being empty."""
        p, empty = self.p, len(projected[0][0]) - 1
        width = p["f_state"].shape[0]
        states = []
        for side, order, (gates, state) in zip(_SIDES, (ids, ids[::-1]), projected, strict=True):

            def inputs(t: int, order=order, gates=gates, state=state) -> tuple[np.ndarray, np.ndarray]:
                return np.take(gates, order[t], axis=0, mode="clip"), np.take(state, order[t], axis=0, mode="clip")

            states.append(gru.run(p, side, *ids.shape, inputs, trace))
        forward, backward = states[0], states[1][::-1]
        there = ids != empty
        attention = np.exp(forward @ p["attention"][:width] + backward @ p["attention"][width:]) * there
        attention /= attention.sum(axis=0)
        value = forward @ p["value"][:width] + backward @ p["value"][width:]
        if trace is not None:
            trace |= {"states": np.concatenate([forward, backward], axis=2), "attention": attention, "value": value}
        return (attention * value).sum(axis=0) + p["value_bias"][0]

    def gradients(self, vectors: np.ndarray, ids: np.ndarray, trace: dict, wanted: np.ndarray) -> tuple[gru.Parameters, np.ndarray]:
        """Gradients of the parameters and of ``vectors``, for gradients ``wanted`` of the windows' scores."""
        p, width = self.p, self.p["f_state"].shape[0]
        states, attention, value = trace["states"], trace["attention"], trace["value"]
        d_value = attention * wanted
        d_attention = d_value * (value - (attention * value).sum(axis=0))
        flat = states.reshape(-1, 2 * width)
        g: gru.Parameters = {
            "value": flat.T @ d_value.ravel(),
            "attention": flat.T @ d_attention.ravel(),
            "value_bias": np.array([wanted.sum()], "f4"),
        }
        d_states = d_value[:, :, None] * p["value"] + d_attention[:, :, None] * p["attention"]
        d_vectors = np.zeros_like(vectors)
        for side, order, own in (("f", ids, d_states[:, :, :width]), ("b", ids[::-1], d_states[::-1, :, width:])):
            d_in = gru.gradients(p, side, trace, own, g).reshape(-1, 3 * width)
            by_word = gru.add_rows(order.ravel(), d_in, len(vectors))
            by_word[-1] = 0
            g[f"{side}_in"], g[f"{side}_bias"] = vectors.T @ by_word, by_word.sum(axis=0)
            d_vectors += by_word @ p[f"{side}_in"].T
        return g, d_vectors

    def documents(self, texts: list[str], lanes: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """The highest window score of each text and where that window starts; -inf for a text without words."""
        known: dict[str, int] = {}
        numbers = [[known.setdefault(w, len(known)) for w in _WORD.findall(t.lower())] for t in texts]
        ids, owner, starts = _windows(numbers, len(known))
        projected = self.project(self.vectors(list(known)))
        best, at = np.full(len(texts), -np.inf), np.zeros(len(texts), np.int64)
        if not len(owner):
            return best, at
        scores = np.concatenate([self.score(projected, ids[:, k : k + lanes]) for k in range(0, ids.shape[1], lanes)])
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        best[owner[first]] = np.maximum.reduceat(scores, first)
        top = np.flatnonzero(scores == best[owner])[::-1]
        at[owner[top]] = starts[top]
        return best, at

    def chance(self, scores: np.ndarray) -> np.ndarray:
        """Scores as probabilities of the toxic label; 0 where there were no words."""
        return np.where(np.isfinite(scores), 1 / (1 + np.exp(-np.clip(self.scale * scores + self.shift, -50, 50))), 0.0)


def _windows(numbers: list[list[int]], empty: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping windows (places x windows), each one's text, and the word it starts at."""
    sizes = np.array([len(x) for x in numbers], dtype=np.int64)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - _LENGTH) // _STEP)), 0)
    owner = np.repeat(np.arange(len(numbers)), counts)
    starts = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * _STEP
    flat = np.fromiter(chain.from_iterable(numbers), np.int32, int(sizes.sum()))
    places = starts + np.arange(_LENGTH)[:, None]
    ids = np.full(places.shape, empty, np.int32)
    inside = places < sizes[owner]
    ids[inside] = flat[(places + (np.cumsum(sizes) - sizes)[owner])[inside]]
    return ids, owner, starts


def train(texts: list[str], toxic: np.ndarray, share: float, width: int = 12, size: int = 12, steps: int = 240, lanes: int = 192, seed: int = 7) -> ToxicityModel:
    """Fit the network to labelled texts; ``share`` is the share of toxic labels where the texts were drawn from.

    Input vectors shrink a little at each step, so that words of single documents don't decide.
    """
    rng = np.random.default_rng(seed)
    words = [_WORD.findall(t.lower()) for t in texts]
    seen, in_toxic = Counter(), Counter()
    for found, bad in zip(map(set, words), toxic, strict=True):
        seen.update(found)
        if bad:
            in_toxic.update(found)
    vocabulary = {w: k for k, (w, n) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:20_000], 1) if n > 2}
    p: gru.Parameters = {
        "words": np.zeros((len(vocabulary) + 1, size), "f4"),
        "chars": rng.normal(0, 0.5, (_TRIGRAMS, size)).astype("f4"),
        "attention": np.zeros(2 * width, "f4"),
        "value": rng.normal(0, 0.3, 2 * width).astype("f4"),
        "value_bias": np.zeros(1, "f4"),
    }
    p["words"][1:] = rng.normal(0, 0.5, (len(vocabulary), size))
    for side in _SIDES:
        p |= gru.start(rng, size, width, side)
    model = ToxicityModel(vocabulary, p)
    total = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    typical = {w: np.log((in_toxic[w] + 0.2) / total[0]) - np.log((seen[w] - in_toxic[w] + 0.2) / total[1]) for w in vocabulary}
    at = np.array([max(range(len(x)), key=lambda k: typical.get(x[k], 0.0)) if x else 0 for x in words])
    bad, good = (np.flatnonzero([bool(x) and y == want for x, y in zip(words, toxic, strict=True)]) for want in (True, False))
    if not len(bad) or not len(good):
        return ToxicityModel(vocabulary, p, 0.0, float(np.log(max(share, 1e-6) / max(1 - share, 1e-6))))
    adam = gru.Adam(p, 0.02)
    for step in range(steps):
        if step == steps // 2:
            at = model.documents(texts)[1] + _LENGTH // 2
        chosen = np.r_[rng.choice(bad, lanes // 2), rng.choice(good, lanes // 2)]
        known: dict[str, int] = {}
        ids = np.full((_LENGTH, lanes), -1, np.int64)
        for lane, k in enumerate(chosen):
            anywhere = lane >= 3 * lanes // 4  # half of the clean windows are random, half are the most suspicious
            middle = rng.integers(len(words[k])) if anywhere else at[k]
            first = max(0, min(int(middle) - int(rng.integers(_LENGTH)), len(words[k]) - _LENGTH))
            window = words[k][first : first + _LENGTH]
            ids[: len(window), lane] = [known.setdefault(w, len(known)) for w in window]
        vectors = model.vectors(list(known))
        ids[ids < 0] = len(known)
        trace: dict = {}
        scores = model.score(model.project(vectors), ids, trace)
        wrong = (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - (np.arange(lanes) < lanes // 2)) / lanes
        g, d_vectors = model.gradients(vectors, ids, trace, wrong.astype("f4"))
        rows, starts = _trigram_rows(list(known))
        counts = np.diff(np.r_[starts, len(rows)])
        g["chars"] = gru.add_rows(rows, np.repeat(d_vectors[:-1] / counts[:, None], counts, axis=0), _TRIGRAMS)
        g["words"] = gru.add_rows(np.array([vocabulary.get(w, 0) for w in known]), d_vectors[:-1], len(p["words"]))
        g["words"][0] = 0
        for inputs in ("words", "chars"):
            g[inputs] += _SHRINK * p[inputs]
        adam.step(g, 1 - step / steps)
    scores = model.documents(texts)[0]
    there = np.isfinite(scores)
    model.scale, model.shift = _calibrated(scores[there], toxic[there], share)
    return model


def _calibrated(scores: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Scale and shift of a logistic curve through the labels, weighted to the share of toxic labels in the source."""
    weight = np.where(toxic, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9))
    x = np.column_stack([scores, np.ones(len(scores))])
    w = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (toxic - chance)) - 1e-2 * w
        curve = (x * (weight * chance * (1 - chance))[:, None]).T @ x + 1e-2 * np.eye(2)
        w += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(w[0]), float(w[1])


def sample(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> tuple[list[str], np.ndarray, float]:
    """A sample to train on: the whole texts of up to ``per_label`` labelled documents of each kind.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; others are left out). Also returns the share of toxic labels.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    chosen = few_of_each(usable, "toxic", per_label)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text <> ''").orderBy("doc_id", "text").toPandas()
    return list(rows["text"]), rows["toxic"].to_numpy() == 1, counts.get(1, 0) / max(1, sum(counts.values()))


def score_column(text: Column, model: ToxicityModel, batch_chars: int = 1 << 20) -> Column:
    """The score (0 to 1) of each text; null texts and texts without words score 0.

    All windows of a text are scored, however long it is.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        scores: list[np.ndarray] = []
        part: list[str] = []
        size = 0
        for n, t in enumerate(texts, 1):
            part.append(t or "")
            size += len(part[-1])
            if size >= batch_chars or n == len(texts):
                scores.append(model.chance(model.documents(part)[0]))
                part, size = [], 0
        return pd.Series(np.concatenate(scores) if scores else [], dtype="float64")

    return scored(text)
