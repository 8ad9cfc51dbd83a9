"""A quality classifier with learned vectors for words and parts of words.

Words, pairs of neighbouring words and short character sequences are hashed to
buckets, and each bucket has a learned vector. A text is the average of the
vectors of all it holds, and a softmax layer turns that into the chance of
label 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 18  # of a bucket number
WIDTH = 16  # components of a learned vector
SEQUENCES = (3, 4, 5)  # bytes of a character sequence
SAMPLE = 4000  # about so many texts are learned from
PASSES = 5
RATE = 3.0  # of the first step; later ones get smaller
BLOCK = 1 << 18  # bytes of a text that are hashed at a time

_SPACE = np.array([b == 0x20 or 0x09 <= b <= 0x0D for b in range(256)])
_GAP = re.compile(rb"[\x20\x09-\x0D]")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.full(2 * BLOCK + 3, 0x100000001B3, np.uint64))


def _bucket(code: np.ndarray, kind: int) -> np.ndarray:
    return ((code + np.uint64(kind)) * _MIX >> np.uint64(64 - BITS)).astype(np.int64)


def _blocks(raw: bytes) -> Iterator[bytes]:
    """``raw`` cut at white space, or inside of words of more than ``BLOCK`` bytes."""
    at = 0
    while at < len(raw):
        gap = _GAP.search(raw, at + BLOCK, at + 2 * BLOCK)
        end = gap.start() if gap else min(len(raw), at + 2 * BLOCK)
        yield raw[at:end]
        at = end


def hashed_features(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Buckets of a whole text as ``kind, buckets``: 0 words, 1 pairs, 2 sequences.

    Sequences are of UTF-8 bytes, lie within a word and may take in the space on
    either side. A pair is known by the difference of its words, which is the
    same for all words that follow themselves. Each text also has one feature that all share, so that an
    empty one has something to be judged by.
    """
    yield 0, _bucket(np.zeros(1, np.uint64), 9)
    last = np.zeros(1, np.uint64)
    for block in _blocks((text or "").encode("utf-8", "surrogatepass")):
        raw = np.frombuffer(b" " + block + b" ", np.uint8)
        space = _SPACE[raw]
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        if not len(starts):
            continue
        inside = np.arange(len(raw)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(raw)]))))
        code = raw.astype(np.uint64)
        word = np.add.reduceat(np.where(space, np.uint64(0), (code + np.uint64(1)) * _POWERS[inside]), starts)
        yield 0, _bucket(word, 0)
        chain = np.concatenate((last, word))
        yield 1, _bucket(chain[1:] - chain[:-1], 1)
        last = word[-1:]
        code = np.where(space, np.uint64(0x20), code)
        before = np.cumsum(space)
        for n in SEQUENCES:
            if len(raw) >= n:
                several = code[: len(code) - n + 1].copy()
                for k in range(1, n):
                    several = several << np.uint64(8) | code[k: len(code) - n + 1 + k]
                yield 2, _bucket(several[before[n - 2: len(raw) - 1] == before[: len(raw) - n + 1]], n)


def feature_weights(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text with their weights in its average.

    Words, pairs and sequences are averaged each on their own, then together.
    """
    found: dict[int, list[np.ndarray]] = {0: [], 1: [], 2: []}
    for kind, buckets in hashed_features(text):
        found[kind].append(buckets)
    parts = [np.concatenate(b) for b in found.values() if b]
    buckets, place = np.unique(np.concatenate(parts), return_inverse=True)
    return buckets.astype(np.int32), np.bincount(place, np.concatenate([np.full(len(p), 1 / (len(parts) * len(p))) for p in parts])).astype(np.float32)


class QualityModel:
    """``margins``: what each bucket adds to the log-odds of label 1."""

    def __init__(self, margins: np.ndarray):
        self.margins = margins

    def score(self, text: str | None) -> float:
        """The chance of label 1."""
        total, count = np.zeros(3), np.zeros(3)
        for kind, buckets in hashed_features(text):
            total[kind] += self.margins[buckets].sum()
            count[kind] += len(buckets)
        held = count > 0
        return float(1 / (1 + np.exp(-np.mean(total[held] / count[held]))))


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> QualityModel:
    """Stochastic gradient descent over ``texts``, given by ``feature_weights``."""
    rng = np.random.default_rng(1)
    vectors = ((rng.random((1 << BITS, WIDTH)) - 0.5) / WIDTH).astype(np.float32)
    output = np.zeros((WIDTH, 2), np.float32)
    step, steps = 0, PASSES * len(texts)
    for _ in range(PASSES):
        for i in rng.permutation(len(texts)):
            buckets, weights = texts[i]
            rate = RATE * (1 - step / steps)
            own = vectors[buckets]
            mean = weights @ own
            odds = np.exp(mean @ output - (mean @ output).max())
            wrong = odds / odds.sum()
            wrong[labels[i]] -= 1
            vectors[buckets] = own - np.outer(weights * (rate / (weights @ weights) ** 0.5), output @ wrong)
            output -= rate * np.outer(mean, wrong)
            step += 1
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """A model from the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, label``) name.

    About ``sample`` labels, chosen by the hash of their document's id, are
    learned from; their texts are read whole. Labels are 0 or 1; those that are
    NULL or name no document are ignored. Without any, all texts score 0.5.
    """
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [feature_weights(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array([b.tobytes() for b, _ in found], pa.binary()),
                                              pa.array([w.tobytes() for _, w in found], pa.binary())], names=["doc_id", "label", "buckets", "weights"])

    labels = labels.select(F.col("doc_id").alias("_labelled"), F.col("label").cast("int").alias("label")).where("label is not null and _labelled is not null")
    share = min(1.0, sample / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("_labelled"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))
    rows = texts.select(F.col("doc_id").cast("string").alias("doc_id"), "label", "text").mapInArrow(weigh, "doc_id string, label int, buckets binary, weights binary").collect()
    if not rows:
        return QualityModel(np.zeros(1 << BITS, np.float32))
    rows.sort(key=lambda r: (r["doc_id"], r["label"], bytes(r["buckets"]), bytes(r["weights"])))
    return train([(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["weights"], np.float32)) for r in rows],
                 np.array([int(r["label"] == 1) for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the chance that a text has label 1.

    NULL texts count as empty. A column of this name is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    kept = [c for c in docs.columns if c != "score"]
    return docs.select(*kept, score(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("score"))
