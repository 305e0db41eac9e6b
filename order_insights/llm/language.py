"""Language identification by a recurrent network over bytes.

The network reads windows of bytes in both directions and gives every position language probabilities; a document's
probabilities are their mean over all of its bytes. It is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import gru
from .shared import few_of_each

_EMPTY = 256  # stands for a place past a text's end
UNKNOWN = "und"


def windows(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of ``length`` bytes (length x windows), and each window's text."""
    counts = np.array([-(-len(t) // length) for t in texts], dtype=np.int64)
    flat = np.full(int(counts.sum()) * length, _EMPTY, dtype=np.int16)
    at = 0
    for t, n in zip(texts, counts, strict=True):
        flat[at : at + len(t)] = np.frombuffer(t, np.uint8)
        at += int(n) * length
    return np.ascontiguousarray(flat.reshape(-1, length).T), np.repeat(np.arange(len(texts)), counts)


@dataclass
class LanguageModel:
    """``labels`` are the languages it knows; ``p`` its parameters, with a row of input weights for each byte."""

    labels: list[str]
    p: gru.Parameters
    width: int

    def _states(self, side: str, ids: np.ndarray, trace: dict | None) -> np.ndarray:
        table = np.vstack([self.p[f"{side}_bytes"], np.zeros((1, 3 * self.width), "f4")])
        table[_EMPTY, : self.width] = gru.HOLD
        gates, states = (np.ascontiguousarray(x) for x in np.split(table, [2 * self.width], axis=1))

        def inputs(t: int) -> tuple[np.ndarray, np.ndarray]:
            return np.take(gates, ids[t], axis=0, mode="clip"), np.take(states, ids[t], axis=0, mode="clip")

        return gru.run(self.p, side, *ids.shape, inputs, trace)

    def positions(self, ids: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Probabilities of each language at each position of windows of bytes."""
        forward = self._states("f", ids, trace)
        backward = self._states("b", ids[::-1], trace)[::-1]
        w = self.p["out"]
        scores = forward @ w[: self.width]
        scores += backward @ w[self.width :]
        scores += self.p["out_bias"]
        if trace is not None:
            trace["states"] = np.concatenate([forward, backward], axis=2)
        np.exp(scores, out=scores)  # states are below 1, so scores are bounded
        scores /= scores @ np.ones((scores.shape[2], 1), "f4")
        return scores

    def documents(self, texts: list[bytes], length: int = 128, lanes: int = 1024) -> np.ndarray:
        """Mean probabilities over all bytes of each text; zeros for an empty one."""
        ids, owner = windows(texts, length)
        sums = np.zeros((len(texts), len(self.labels)))
        for k in range(0, ids.shape[1], lanes):
            part = ids[:, k : k + lanes]
            found = self.positions(part)
            found *= (part != _EMPTY)[:, :, None]
            np.add.at(sums, owner[k : k + lanes], found.sum(axis=0))
        return sums / np.maximum(1, [len(t) for t in texts])[:, None]


def train(texts: list[bytes], labels: list[str], width: int = 8, steps: int = 250, length: int = 48, lanes: int = 192, seed: int = 7) -> LanguageModel:
    """Fit the network on random windows of the texts, each language as often as any other."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    p: gru.Parameters = {"out": rng.normal(0, 0.3, (2 * width, len(names))).astype("f4"), "out_bias": np.zeros(len(names), "f4")}
    for side in ("f", "b"):
        made = gru.start(rng, 1, width, side)
        p |= {k: made[k] for k in (f"{side}_gates", f"{side}_state")}
        p[f"{side}_bytes"] = rng.normal(0, 0.5, (256, 3 * width)).astype("f4")
    model = LanguageModel(names, p, width)
    joined = [np.frombuffer(b" ".join(t for t, x in zip(texts, labels, strict=True) if x == name).ljust(length + 1), np.uint8) for name in names]
    adam = gru.Adam(p, 0.02)
    for step in range(steps):
        target = rng.integers(0, len(names), lanes)
        ids = np.stack([joined[k][(at := rng.integers(0, len(joined[k]) - length)) : at + length] for k in target], axis=1).astype(np.int16)
        trace: dict = {}
        wrong = model.positions(ids, trace)
        wrong[:, np.arange(lanes), target] -= 1
        wrong /= wrong.shape[0] * lanes
        states = trace["states"].reshape(-1, 2 * width)
        g: gru.Parameters = {"out": states.T @ wrong.reshape(len(states), -1), "out_bias": wrong.sum(axis=(0, 1))}
        back = wrong @ p["out"].T
        for side, own, read in (("f", back[:, :, :width], ids), ("b", back[::-1, :, width:], ids[::-1])):
            inputs = gru.gradients(p, side, trace, own, g)
            g[f"{side}_bytes"] = gru.add_rows(read.ravel(), inputs.reshape(-1, 3 * width), 256)
        adam.step(g, 1 - step / steps)
    return model


def sample(docs: DataFrame, per_language: int = 300) -> tuple[list[bytes], list[str]]:
    """A sample to train on: for each language the whole texts of up to ``per_language`` documents."""
    usable = docs.where("lang is not null and text <> ''").select("doc_id", "lang", "text")
    rows = few_of_each(usable, "lang", per_language).orderBy("lang", "doc_id", "text").toPandas()
    return [t.encode() for t in rows["text"]], list(rows["lang"])


def identify(docs: DataFrame, model: LanguageModel | None, batch_bytes: int = 1 << 20) -> DataFrame:
    """The language of each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``lang_pred``, ``score``.

    Null texts and texts without a letter are ``und`` with score 0, as is everything without a model. Every byte of a
    text counts, however long it is. Repeated rows get equal answers, and an empty table gives no rows.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [t.as_py() for t in b.column(1)]
            readable = [k for k, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
            langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            part: list[int] = []
            size = 0
            for n, k in enumerate(readable, 1):
                part.append(k)
                size += len(texts[k])
                if size >= batch_bytes or n == len(readable):
                    found = model.documents([texts[i].encode() for i in part])
                    scores[part] = np.minimum(found.max(axis=1), 1)
                    for i, best in zip(part, found.argmax(axis=1), strict=True):
                        langs[i] = model.labels[best]
                    part, size = [], 0
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(langs), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(predicted, "doc_id bigint, lang_pred string, score double")
