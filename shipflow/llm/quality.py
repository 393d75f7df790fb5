"""Document quality by attention over passages (multiple-instance learning).

Only whole documents have labels, but often a few passages decide. Each passage of 50 words is
encoded from what it looks like (cases, symbols, punctuation, repetition, word lengths), a gated attention
layer learns from the document labels which passages matter, and the weighted sum of the encoded
passages gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import pieces, send_package
from .labelled import labelled_sample

PASSAGE_WORDS = 50
#: Documents with label 0 and with label 1 that the model is fitted on, at most.
SAMPLE_PER_CLASS = 2000
THRESHOLD = 0.7
ENCODED, GATES = 16, 8

#: Byte classes whose share in a passage is a feature; non-ASCII letters count as other bytes.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:?'\"()-", b"!", b"#*$%&|<>", b"@/_=+{}[]\\^~`"]
BYTE_CLASS = np.full(256, len(CLASSES), dtype=np.int64)
for _i, _members in enumerate(CLASSES):
    BYTE_CLASS[list(_members)] = _i
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
FEATURES = len(CLASSES) + 6


def passage_features(texts: list[bytes], passage_words: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of all texts, and the text that each passage belongs to.

    A text without words has one passage of zeros.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
    space = SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    ends = np.flatnonzero(space & np.concatenate([[False], ~space[:-1]]))
    owner = np.searchsorted(text_starts, starts, side="right") - 1
    empty = np.setdiff1d(np.arange(len(texts)), owner)
    if not len(starts):
        return np.zeros((len(texts), FEATURES)), empty
    first_word = np.searchsorted(owner, np.arange(len(texts)))
    number = (np.arange(len(starts)) - first_word[owner]) // passage_words
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (number[1:] != number[:-1])]))
    passage = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(starts))))
    words = np.bincount(passage)
    lengths = (ends - starts).astype(float)
    chars = np.bincount(passage, lengths)

    sizes = ends - starts
    inside = np.flatnonzero(~space)
    of_byte = np.repeat(passage, sizes)
    shares = np.bincount(of_byte * (len(CLASSES) + 1) + BYTE_CLASS[data[inside]],
                         minlength=len(new) * (len(CLASSES) + 1)).reshape(len(new), -1)[:, :-1] / chars[:, None]
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(sizes.max()), 0x100000001B3, dtype=np.uint64))
        place = np.arange(len(inside)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hashes = np.add.reduceat((data[inside].astype(np.uint64) + np.uint64(1)) * powers[place], np.cumsum(sizes) - sizes)
    order = np.lexsort((hashes, passage))
    fresh = np.concatenate([[True], (hashes[order][1:] != hashes[order][:-1]) | (passage[order][1:] != passage[order][:-1])])
    different = np.bincount(passage[order][fresh], minlength=len(new)) / words
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])])
    mean = chars / words
    spread = np.sqrt(np.maximum(np.bincount(passage, lengths ** 2) / words - mean ** 2, 0))
    single = np.bincount(passage, lengths == 1) / words
    features = np.column_stack([shares, different, np.bincount(passage, again) / words, np.minimum(mean, 30) / 10,
                                np.minimum(spread, 30) / 10, single, np.log1p(words) / 4])
    return np.vstack([features, np.zeros((len(empty), FEATURES))]), np.concatenate([owner[new], empty])


class AttentionModel:
    """Gated attention over encoded passages, fitted by gradient descent (Adam) on document labels."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.parts = {"encode": draw(FEATURES, ENCODED), "encode0": np.zeros(ENCODED), "tanh": draw(ENCODED, GATES),
                      "gate": draw(ENCODED, GATES), "weigh": draw(GATES), "score": draw(ENCODED), "score0": np.zeros(1)}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def forward(self, x: np.ndarray, owner: np.ndarray, n: int) -> dict:
        """``owner`` is sorted and names each of the ``n`` documents at least once."""
        p = self.parts
        h = np.tanh(x @ p["encode"] + p["encode0"])
        t, g = np.tanh(h @ p["tanh"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        e = np.exp(np.clip((t * g) @ p["weigh"], -30, 30))
        a = e / np.bincount(owner, e, minlength=n)[owner]
        z = np.add.reduceat(a[:, None] * h, np.searchsorted(owner, np.arange(n)))
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "y": 1 / (1 + np.exp(-np.clip(z @ p["score"] + p["score0"], -30, 30)))}

    def fit(self, x: np.ndarray, owner: np.ndarray, y: np.ndarray, rounds: int = 400, rate: float = 0.02) -> AttentionModel:
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x, p = (x - self.mean) / self.scale, self.parts
        weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
        for step in range(1, rounds + 1):
            f = self.forward(x, owner, len(y))
            error = (f["y"] - y) * weight
            to_z = error[:, None] * p["score"]
            to_a = (f["h"] * to_z[owner]).sum(axis=1)
            to_e = f["a"] * (to_a - np.bincount(owner, f["a"] * to_a)[owner])
            gated = to_e[:, None] * p["weigh"]
            to_t, to_g = gated * f["g"] * (1 - f["t"] ** 2), gated * f["t"] * f["g"] * (1 - f["g"])
            to_h = (f["a"][:, None] * to_z[owner] + to_t @ p["tanh"].T + to_g @ p["gate"].T) * (1 - f["h"] ** 2)
            slopes = {"encode": x.T @ to_h, "encode0": to_h.sum(axis=0), "tanh": f["h"].T @ to_t, "gate": f["h"].T @ to_g,
                      "weigh": (f["t"] * f["g"]).T @ to_e, "score": f["z"].T @ error, "score0": error.sum(keepdims=True)}
            for k, (m, v) in moments.items():
                slope = slopes[k] + 1e-5 * p[k]
                m += 0.1 * (slope - m)
                v += 0.01 * (slope ** 2 - v)
                p[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return self

    def score(self, texts: list[bytes]) -> np.ndarray:
        x, owner = passage_features(texts)
        order = np.argsort(owner, kind="stable")
        return self.forward((x[order] - self.mean) / self.scale, owner[order], len(texts))["y"]


def fit_quality(docs: DataFrame, labels: DataFrame, fold: Column, per_class: int = SAMPLE_PER_CLASS) -> AttentionModel:
    """The model fitted on at most ``per_class`` documents of each label outside ``fold``.

    Without documents of both labels the model stays unfitted and scores every text 1: nothing is rejected.
    """
    sample = labelled_sample(docs, labels, "quality", fold, per_class)
    model, y = AttentionModel(), sample["y"].to_numpy(dtype=float)
    if len(set(y)) < 2:
        model.parts = {k: v * 0 for k, v in model.parts.items()} | {"score0": np.array([30.0])}
        return model
    features, owners, at = [], [], 0
    for run in pieces(sample["text"]):
        x, owner = passage_features(run)
        features.append(x)
        owners.append(owner + at)
        at += len(run)
    x, owner = np.vstack(features), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return model.fit(x[order], owner[order], y)


def score_quality(docs: DataFrame, model: AttentionModel, to: str = "score") -> DataFrame:
    """Add ``to`` double: how likely label 1 is, from the whole text; null and empty texts score alike."""
    send_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([shared.value.score(run) for run in pieces(texts)] or [np.empty(0)]))

    return docs.withColumn(to, score("text"))
