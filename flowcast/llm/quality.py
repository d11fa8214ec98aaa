"""A quality classifier learned from overlapping heuristic labellers.

Simple rules vote good, bad or nothing on each document. Expectation
maximisation finds how accurate each rule is from their agreement alone, and
the resulting posterior labels train a linear scorer on hashed features. The
scorer sees the whole text's make-up, so it also judges documents on which the
rules are silent or divided.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flowcast.llm.staging import staged
from flowcast.llm.workers import frugal

#: Kinds of characters, by byte: lower case and non-ASCII text, upper case, digits, spaces, line ends,
#: sentence marks, quotes and dashes, and eight kinds of other signs.
KINDS = 16
_KIND = np.full(256, 0, np.uint8)
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
for _sign in range(33, 127):
    if not chr(_sign).isalnum():
        _KIND[_sign] = 8 + _sign % 8
for _kind, _signs in ((3, b" \t"), (4, b"\n\r\x0b\x0c"), (5, b".,;:?"), (6, b"'\"-()")):
    _KIND[list(_signs)] = _kind

#: Hashed features: runs of three kinds of characters, and shares of the text in steps.
BUCKETS = 1024
#: Words among which repeated ones are counted.
STRETCH = 1000
RULES = ("signs", "letters", "dressed", "repeats", "variety", "capitals", "cells", "shouts")
GOOD, SILENT, BAD = 0, 1, 2


def _vote(value: float, good: float, bad: float) -> int:
    """Good up to one bound, bad from the other on, silent between them."""
    return GOOD if value <= good else BAD if value >= bad else SILENT


def describe(text: bytes) -> tuple[list[int], np.ndarray]:
    """The votes of RULES on a text, and its hashed features."""
    words = text.split()
    n = max(len(words), 1)
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    of_kind = np.bincount(kinds, minlength=KINDS) / max(len(kinds), 1)
    signs = float(of_kind[7:].sum())
    repeats = sum(map(eq, words, words[1:])) / n
    letters = of_kind[0] + of_kind[1]
    inked = 1 - of_kind[3] - of_kind[4]
    capitals = float(of_kind[1] / letters) if letters else 0.0
    runs = kinds[np.flatnonzero(np.diff(kinds, prepend=255))].astype(np.uint32) if len(kinds) else np.zeros(0, np.uint32)
    cells = words.count(b"|") / n
    # Any long text repeats most of its words, so distinct words are counted in stretches of the whole text.
    variety = 1 - sum(len(set(words[k : k + STRETCH])) for k in range(0, len(words), STRETCH)) / n
    shouts = text.count(b"!!") / n
    votes = [
        _vote(signs, 0.02, 0.08),
        _vote(1 - float((letters + of_kind[2]) / inked) if len(words) else 1.0, 0.1, 0.2),
        _vote(np.count_nonzero(runs >= 7) / n, 0.05, 0.3),
        _vote(repeats, 0.05, 0.2),
        _vote(variety, 0.8, 0.9) if n > 50 else SILENT,
        _vote(capitals, 0.15, 0.4) if n > 5 else SILENT,
        _vote(cells, 0.01, 0.1),
        _vote(shouts, 0.02, 0.1),
    ]
    features = np.zeros(BUCKETS, np.float32)
    if len(runs) > 2:
        codes = (runs[:-2] * KINDS + runs[1:-1]) * KINDS + runs[2:]
        features += np.bincount((codes * np.uint32(2654435761)) >> np.uint32(22), minlength=BUCKETS)
        features = np.sqrt(features / len(codes))
    for k, share in enumerate((signs, repeats, capitals, cells, shouts, 0.0 if words else 1.0)):
        step = min(int(np.sqrt(share) * 10), 9)
        features[(k * 10 + step + 1) * 2654435761 % (1 << 32) >> 22] += 1
    return votes, features


@dataclass(frozen=True)
class Labellers:
    """What expectation maximisation learned of good documents (class 0) and of each kind of bad ones.

    A document rarely has more than one kind of defect, and rules that look for
    another kind then call it good. So there is a class for each rule, which may
    end up shared or empty, and rules are independent within a class only.
    """

    shares: np.ndarray  # by class
    votes: np.ndarray  # by rule, class and vote: the probability of the vote

    def classes(self, patterns: np.ndarray) -> np.ndarray:
        """The probability of each class for documents with these votes; silence says nothing."""
        logs = np.log(self.shares) + sum(np.where(rule[:, None] == SILENT, 0, np.log(self.votes[k][:, rule]).T) for k, rule in enumerate(patterns.T))
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """The probability that a document with these votes is bad."""
        return 1 - self.classes(patterns)[:, 0]


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> Labellers:
    """Fits ``Labellers`` to how many documents have each pattern of votes.

    At the start a document is of the class of the first rule that calls it
    bad, or good if none does.
    """
    bad = patterns == BAD
    first = np.where(bad.any(axis=1), bad.argmax(axis=1) + 1, 0)
    classes = np.where(np.arange(patterns.shape[1] + 1) == first[:, None], 1.0, 0.0)
    for _ in range(rounds):
        weight = classes * counts[:, None] + 1e-9
        votes = np.stack([np.stack([np.bincount(rule, w, minlength=3) for w in weight.T]) for rule in patterns.T])
        votes = votes + 1e-2
        votes[:, :, SILENT] = 0
        votes /= votes.sum(axis=2, keepdims=True)
        votes[:, :, SILENT] = 1
        model = Labellers((weight.sum(axis=0) + 1e-3) / (weight.sum() + 1e-3 * weight.shape[1]), votes)
        classes = model.classes(patterns)
    return model


def fit_scorer(features: np.ndarray, bad: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer, the last one its constant, fitted by accelerated gradient descent."""
    x = np.hstack([features, np.ones((len(features), 1))])  # in double precision, like the weights
    weights = ahead = np.zeros(x.shape[1])
    rate = 4 / max(float((x**2).sum(axis=1).max()), 1)
    for k in range(rounds):
        gradient = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - bad) / len(x) + penalty * ahead
        new = ahead - rate * gradient
        weights, ahead = new, new + k / (k + 3) * (new - weights)
    return weights


def _texts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The texts as bytes, and ``draw``, a hash of id and text."""
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))
    return texts.withColumn("draw", F.xxhash64("doc_id", "data", F.lit(seed)))


def heuristic_votes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``pattern``, the votes of RULES on each document as digits to base three, and ``draw``, its place in the sampling order."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 3 ** np.arange(len(RULES))
        for batch in batches:
            patterns = [int(powers @ describe(x.as_py())[0]) for x in batch.column("data")]
            yield pa.RecordBatch.from_arrays([batch.column("draw"), pa.array(patterns, pa.int32())], names=["draw", "pattern"])

    return _texts(docs, seed).select("draw", "data").mapInArrow(frugal(vote), "draw bigint, pattern int")


def quality_scores(docs: DataFrame, sample: int = 8192, threshold: float = 0.5, seed: int = 42) -> DataFrame:
    """One row per document: ``weak_bad``, the rules' posterior, ``bad``, the scorer's probability, and ``kept``.

    All documents vote and all are scored; the scorer is fitted on ``sample``
    documents, those with the smallest hashes of id and text. A document is kept while ``bad`` is
    below ``threshold``. A null text is judged like an empty one, which has
    nothing to learn from and is rejected. Rows that repeat an id are judged
    each; extra columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    votes = staged(heuristic_votes(docs, seed))
    counted = votes.groupBy("pattern").count().orderBy("pattern").collect()  # at most 3 ** len(RULES) rows
    codes = np.array([r["pattern"] for r in counted], np.int64)
    patterns = codes[:, None] // 3 ** np.arange(len(RULES)) % 3
    labellers = fit_labellers(patterns, np.array([r["count"] for r in counted], float))
    posterior = dict(zip(codes.tolist(), labellers.posterior(patterns).tolist()))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(x.as_py()) for x in batch.column("data")]
            code = [int(3 ** np.arange(len(RULES)) @ v) for v, _ in found]
            yield pa.RecordBatch.from_arrays([pa.array(code, pa.int32()), pa.array([f.tobytes() for _, f in found], pa.binary())], names=["pattern", "features"])

    # Only equal rows share a hash, so more than the sample are found only where these repeat.
    last = votes.select("draw").orderBy("draw").limit(sample).agg(F.max("draw")).first()[0]
    drawn = _texts(docs, seed).where(F.col("draw") <= F.lit(last)).select("data").mapInArrow(frugal(features), "pattern int, features binary").limit(2 * sample).toArrow()
    weights = np.zeros(BUCKETS + 1)
    if len(drawn):
        x = np.frombuffer(b"".join(drawn.column("features").to_pylist()), np.float32).reshape(-1, BUCKETS)
        weights = fit_scorer(x, np.array([posterior[p] for p in drawn.column("pattern").to_pylist()]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 3 ** np.arange(len(RULES))
        for batch in batches:
            weak, bad = [], []
            for text in batch.column("data"):
                vote, x = describe(text.as_py())
                weak.append(posterior[int(powers @ vote)])
                bad.append(float(1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1])))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weak, pa.float64()), pa.array(bad, pa.float64())], names=["doc_id", "weak_bad", "bad"])

    scored = _texts(docs).select("doc_id", "data").mapInArrow(frugal(score), "doc_id bigint, weak_bad double, bad double")
    return scored.withColumn("kept", F.col("bad") < threshold)
