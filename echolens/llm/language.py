"""Naming the language of texts with a recurrent network over their bytes.

A small gated recurrent network reads the bytes forwards and backwards and
gives every byte its probability for each language; a document's probability is
the mean over all its bytes.  Training is plain backpropagation through time in
numpy, on short windows from a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from echolens.llm.encoding import by_bytes, tidied

UNKNOWN = "und"
HIDDEN = 12
WINDOW = 128
WINDOWS_AT_ONCE = 4096
SAMPLE_PER_LANGUAGE = 1500
TRAINING_STEPS = 400


@dataclass
class Direction:
    """Weights of one reading direction; gates are reset, update and candidate, in this order."""

    byte: np.ndarray  # 256 x 3H: what each byte adds to the gates
    state: np.ndarray  # H x 3H
    out: np.ndarray  # H x languages

    def arrays(self) -> list[np.ndarray]:
        return [self.byte, self.state, self.out]


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [*self.forward.arrays(), *self.backward.arrays(), self.bias]


def new_model(languages: list[str], rng: np.random.Generator, hidden: int = HIDDEN) -> LanguageModel:
    def direction() -> Direction:
        return Direction(*(rng.normal(0, s, shape).astype(np.float32) for s, shape in (
            (0.3, (256, 3 * hidden)), (hidden**-0.5, (hidden, 3 * hidden)), (hidden**-0.5, (hidden, len(languages))))))

    return LanguageModel(languages, direction(), direction(), np.zeros(len(languages), np.float32))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read(d: Direction, steps: np.ndarray, order: range, scores: np.ndarray, kept: list | None = None) -> None:
    """Read windows of bytes (one row of ``steps`` for each position) in this order and add to each position's scores.

    ``kept`` gets what training needs of each step.
    """
    hidden = d.state.shape[0]
    h = np.zeros((steps.shape[1], hidden), np.float32)
    for t in order:
        x, u = d.byte[steps[t]], h @ d.state
        gates = sigmoid(x[:, : 2 * hidden] + u[:, : 2 * hidden])
        r, z = gates[:, :hidden], gates[:, hidden:]
        c = np.tanh(x[:, 2 * hidden:] + r * u[:, 2 * hidden:])
        before, h = h, h + z * (c - h)
        scores[t] += h @ d.out
        if kept is not None:
            kept.append((t, before, r, z, c, u[:, 2 * hidden:], h))


def position_probabilities(model: LanguageModel, steps: np.ndarray) -> np.ndarray:
    scores = np.tile(model.bias, (*steps.shape, 1))
    read(model.forward, steps, range(len(steps)), scores)
    read(model.backward, steps, range(len(steps) - 1, -1, -1), scores)
    np.exp(scores - scores.max(-1, keepdims=True), out=scores)
    return scores / scores.sum(-1, keepdims=True)


def gradients(model: LanguageModel, steps: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all positions, and its gradient for each of ``model.arrays()``."""
    scores, kept = np.tile(model.bias, (*steps.shape, 1)), ([], [])
    read(model.forward, steps, range(len(steps)), scores, kept[0])
    read(model.backward, steps, range(len(steps) - 1, -1, -1), scores, kept[1])
    p = np.exp(scores - scores.max(-1, keepdims=True))
    p /= p.sum(-1, keepdims=True)
    hit = p[:, np.arange(steps.shape[1]), labels]
    loss = float(-np.log(np.maximum(hit, 1e-9)).mean())
    p[:, np.arange(steps.shape[1]), labels] -= 1
    p /= steps.size
    out = []
    for d, states in zip((model.forward, model.backward), kept, strict=True):
        hidden = d.state.shape[0]
        byte, state, weight = (np.zeros_like(a) for a in d.arrays())
        back = np.zeros((steps.shape[1], hidden), np.float32)
        for t, before, r, z, c, u, h in reversed(states):
            weight += h.T @ p[t]
            dh = back + p[t] @ d.out.T
            dc = dh * z * (1 - c * c)
            dr, dz = dc * u * r * (1 - r), dh * (c - before) * z * (1 - z)
            np.add.at(byte, steps[t], np.hstack([dr, dz, dc]))
            du = np.hstack([dr, dz, dc * r])
            state += before.T @ du
            back = dh * (1 - z) + du @ d.state.T
        out += [byte, state, weight]
    return loss, [*out, p.sum((0, 1))]


def train(texts: list[bytes], labels: list[str], steps: int = TRAINING_STEPS, window: int = 48, batch: int = 256, seed: int = 1) -> LanguageModel:
    """Fit a model to labelled texts of a few dozen bytes or more; shorter ones are repeated to fill a window."""
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    model = new_model(languages, rng)
    code = np.array([languages.index(x) for x in labels])
    long = [np.frombuffer(t * (window // len(t) + 1) if len(t) < window else t, np.uint8) for t in texts]
    moments = [(np.zeros_like(a), np.zeros_like(a)) for a in model.arrays()]
    for i in range(1, steps + 1):
        rows = rng.integers(0, len(long), batch)
        starts = [int(rng.integers(0, len(long[r]) - window + 1)) for r in rows]
        found = np.stack([long[r][s: s + window] for r, s in zip(rows, starts, strict=True)], 1)
        for a, g, (m, v) in zip(model.arrays(), gradients(model, found, code[rows])[1], moments, strict=True):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            a -= 0.02 * (1 - i / (steps + 1)) * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
    return model


def training_sample(labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE, seed: int = 1) -> tuple[list[bytes], list[str]]:
    """About ``per_language`` labelled texts of each language, a window of 200 characters from each."""
    rows = labelled.select(F.col(text).alias("text"), F.col(language).cast("string").alias("lang")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    at = F.floor(F.rand(seed) * F.greatest(F.length("text") - 200, F.lit(1))).cast("int") + 1
    # Texts without a letter in the window say nothing about a language.
    found = rows.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in counts.items()}, seed).select(F.substring("text", at, F.lit(200)).alias("text"), "lang")
    found = found.where(F.col("text").rlike(r"\p{L}")).collect()
    found.sort(key=lambda r: (r["lang"], r["text"]))
    return [r["text"].encode() for r in found], [r["lang"] for r in found]


def document_probabilities(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Each text's mean probability of every language over all its bytes; zeros for an empty text.

    Texts are read in windows, so a text of any length takes bounded memory.
    """
    length = np.array([len(t) for t in texts], np.int64)
    windows = -(-length // WINDOW)
    owner, total = np.repeat(np.arange(len(texts)), windows), np.zeros((len(texts), len(model.languages)))
    padded = np.zeros(int(windows.sum()) * WINDOW, np.uint8)
    at = np.concatenate([[0], np.cumsum(windows)]) * WINDOW
    for t, a in zip(texts, at, strict=False):
        padded[a: a + len(t)] = np.frombuffer(t, np.uint8)
    padded = padded.reshape(-1, WINDOW)
    filled = np.minimum(WINDOW, np.repeat(length, windows) - WINDOW * (np.arange(len(owner)) - np.repeat(at[:-1] // WINDOW, windows)))
    # Windows of about the same fill share a pass, so that short texts aren't read as if they were long.
    order = np.argsort(-filled, kind="stable")
    for i in range(0, len(order), WINDOWS_AT_ONCE):
        rows = order[i: i + WINDOWS_AT_ONCE]
        steps = np.ascontiguousarray(padded[rows, : filled[rows[0]]].T)
        p = position_probabilities(model, steps)
        p[np.arange(len(steps))[:, None] >= filled[rows]] = 0
        np.add.at(total, owner[rows], p.sum(0))
    return total / np.maximum(length, 1)[:, None]


def name_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Each document as a struct ``row`` with ``lang_pred`` and ``score``, its mean probability.

    Nothing but the text is looked at.  A null text or one without a letter
    gets the language ``und`` and the score 0.
    """
    out = StructType([StructField("row", docs.schema), StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand numbers, whatever the input

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*sent.value.languages, UNKNOWN], object)
        for b in tidied(batches):
            at = 0
            for texts in by_bytes(pc.fill_null(b.column(0).field(where), "")):
                known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                p = document_probabilities(sent.value, texts.cast(pa.binary()).to_pylist())
                best = np.where(known, p.argmax(1), len(names) - 1)
                row = b.column(0).slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays([row, pa.array(names[best], pa.string()), pa.array(np.where(known, p.max(1), 0.0).clip(0, 1))], names=out.names)

    where = docs.columns.index(text)
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).mapInArrow(each, out)


def learned_languages(docs: DataFrame, labelled: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``name_languages`` with a model trained on ``labelled``; without labels every document is ``und``."""
    texts, labels = training_sample(labelled, text, language)
    if not texts:
        return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return name_languages(docs, train(texts, labels), text)
