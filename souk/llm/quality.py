"""Text quality learned without labels, from heuristics that vote.

Seven simple rules vote good, poor or nothing on each document.  Expectation
maximisation estimates how often each rule is right from how the rules agree,
and so the probability that a document with given votes is good.  These
probabilities then train a linear scorer over hashed words and word endings, which judges
every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.texts import groups, mix, words

RULES = ("marks", "capitals", "repeats", "sentences", "word_length", "lines", "size")
FEATURES = 1 << 12
"""The first half is for word endings, the second for whole words."""
_MARKS = b"#$%&*|!@^~<>{}[]\\=_+"
_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))


def _votes(text: bytes, hashes: np.ndarray) -> list[int]:
    """1 for good, -1 for poor, 0 for no opinion, by rule."""
    size, count = max(len(text), 1), max(len(hashes), 1)
    marks = (len(text) - len(text.translate(None, _MARKS))) / size
    large, small = (len(text) - len(text.translate(None, x)) for x in (_CAPITALS, _SMALL))
    capitals = large / max(large + small, 1)
    most = np.unique(hashes, return_counts=True)[1].max(initial=0) / count
    stops = sum(text.count(x) for x in (b".", b"?", b"!")) / count
    lines = [x for x in text.split(b"\n") if x.strip()]
    distinct = len(set(lines)) / max(len(lines), 1)
    judge = lambda good, poor: 1 if good else -1 if poor else 0
    return [
        judge(marks < 0.005, marks > 0.03), judge(capitals < 0.1, capitals > 0.3), judge(count > 20 and most < 0.12, count > 20 and most > 0.3),
        judge(0.02 < stops < 0.3, stops < 0.01 or stops > 0.6), judge(3 < size / count < 9, size / count > 14), judge(len(lines) > 2 and distinct > 0.9, distinct < 0.5), judge(count >= 30, count < 5),
    ]


def _features(texts: list[bytes | None]) -> tuple[np.ndarray, list[list[int]]]:
    """Root frequencies of hashed word endings and words, and votes, by text."""
    texts = [x or b"" for x in texts]
    found = words(texts, lower=False)
    half = FEATURES // 2
    endings, whole = ((mix(x.astype(np.uint64)) % np.uint64(half)).astype(np.int64) for x in (found.tails, found.hashes))
    owner = np.repeat(np.arange(len(texts)), np.diff(found.starts)) * FEATURES
    counts = np.bincount(np.concatenate((owner + endings, owner + half + whole)), minlength=len(texts) * FEATURES).reshape(-1, FEATURES)
    sizes = np.maximum(np.diff(found.starts), 1)[:, None]
    return np.sqrt(counts / sizes).astype(np.float32), [_votes(t, found.hashes[a:b]) for t, a, b in zip(texts, found.starts, found.starts[1:])]


def _read_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in groups(batches):
        texts = [x or b"" for x in batch.column("text").to_pylist()]
        found = words(texts, lower=False)
        yield pa.RecordBatch.from_arrays([pa.array([_votes(t, found.hashes[a:b]) for t, a, b in zip(texts, found.starts, found.starts[1:])], pa.list_(pa.int64()))], ["votes"])


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, float]:
    """Expectation maximisation over distinct vote patterns (n, rules).

    Returns for each class (poor, good), rule and vote (-1, 0, 1) its log
    probability, and the log odds of a good document.  Votes are independent
    within a class, and the first guess is the majority.
    """
    good = 1 / (1 + np.exp(-patterns.sum(1).astype(float)))
    chosen = np.stack([patterns == v for v in (-1, 0, 1)], 2)
    for _ in range(rounds):
        share = np.stack([(1 - good) * counts, good * counts])
        tables = np.log((np.einsum("cn,nrv->crv", share, chosen) + 1) / (share.sum(1)[:, None, None] + 3))
        prior = np.log((share[1].sum() + 1) / (share[0].sum() + 1))
        odds = prior + np.einsum("nrv,rv->n", chosen, tables[1] - tables[0])
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return tables, float(prior)


@dataclass
class QualityModel:
    """What the rules' votes are worth, and the weights of the linear scorer."""

    tables: np.ndarray
    prior: float
    weights: np.ndarray
    bias: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        gain = self.tables[1] - self.tables[0]
        odds = self.prior + sum(gain[r][votes[:, r] + 1] for r in range(len(RULES)))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def judge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            features, votes = _features(batch.column("text").to_pylist())
            score = 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30).astype(float)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array(self.posterior(np.array(votes, int).reshape(-1, len(RULES)))), pa.array(score >= 0.5)], ["doc_id", "score", "rule_score", "keep"])


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in groups(batches):
        features, votes = _features(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([x.astype(np.float16).tobytes() for x in features], pa.binary()), pa.array(votes, pa.list_(pa.int64()))], ["features", "votes"])


def learn_quality(documents: DataFrame, sample: int = 8192) -> QualityModel:
    """Weigh the rules over all documents (doc_id, text) and fit the scorer.

    Only the scorer's fit uses a sample: about ``sample`` documents, taken by the
    hash of their id.  There are at most 3**7 patterns of votes.
    """
    source = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = source.select("text").mapInArrow(_read_votes, "votes array<long>").groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").collect()
    patterns, counts = np.array([r["votes"] for r in rows], int).reshape(-1, len(RULES)), np.array([r["n"] for r in rows], float)
    tables, prior = label_model(patterns, counts)
    share = min(1.0, sample / max(counts.sum(), 1))
    chosen = source.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).mapInArrow(_sampled, "features binary, votes array<long>").limit(2 * sample).toArrow()
    features = np.frombuffer(b"".join(chosen["features"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    model = QualityModel(tables, prior, np.zeros(FEATURES, np.float32), 0.0)
    if len(features):
        target = model.posterior(np.array(chosen["votes"].to_pylist(), int)).astype(np.float32)
        wide = np.hstack([features, np.ones((len(features), 1), np.float32)])
        weights, speed = np.zeros((2, FEATURES + 1), np.float32)
        for _ in range(300):
            error = 1 / (1 + np.exp(-np.clip(wide @ weights, -30, 30))) - target
            speed = 0.9 * speed - 2.0 * (wide.T @ error / len(wide) + 1e-5 * weights)
            weights += speed
        model.weights, model.bias = weights[:-1], float(weights[-1])
    return model


def judge_quality(documents: DataFrame, sample: int = 8192) -> DataFrame:
    """Learn from the documents and judge each: doc_id, score (the probability
    that the text is good), rule_score (from the votes alone) and keep.

    A null text is empty.  Repeated rows are judged alike.
    """
    model = learn_quality(documents, sample)
    source = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(model.judge, "doc_id long, score double, rule_score double, keep boolean")
