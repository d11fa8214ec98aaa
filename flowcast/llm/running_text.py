"""Running text coded by mixed predictors that know the words before.

Frequent words have a binary code, short ones for the most frequent, and all
others share the code of a rare word. Each bit of a code is predicted from
several hashed contexts: the document's class and the words before. The
predictors' logits are combined by weights that a gate selects, and the mix is
refined by what followed such a prediction. Counts and weights are learned
online: a task predicts each stretch of text from those before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowcast.llm.workers import frugal

#: Words with a code of their own, and how often each must have been seen.
FREQUENT, SEEN = 1 << 14, 3
PREDICTORS = 4
INPUTS = PREDICTORS + 1
#: Gates: the bit's place in the code (8) and how well the word before is known there (4).
GATES, LEVELS = 32, [1, 8, 128]
#: Steps of the mixed logit for the refinement, from -8 to 8.
REFINED = 33
#: Tokens that are predicted together, and that one task learns from at least.
STRETCH, LEARNED = 1 << 16, 1 << 22
#: Cells of a table that are summed together.
BLOCK = 1 << 16
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def slot_bits(tokens: int) -> int:
    """Tables grow with the training text, up to a size that every task can hold."""
    return min(max(int(tokens).bit_length() - 5, 14), 21)


def prefix_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Huffman's code for each count: its bits after a leading one, and its length."""
    heap = [(int(c), k) for k, c in enumerate(counts)]
    heapify(heap)
    children = []
    while len(heap) > 1:
        (a, left), (b, right) = heappop(heap), heappop(heap)
        heappush(heap, (a + b, len(counts) + len(children)))
        children.append((left, right))
    codes, lengths = np.ones(len(counts) + len(children), np.uint64), np.zeros(len(counts) + len(children), np.int64)
    for node in range(len(children) - 1, -1, -1):
        for bit, child in enumerate(children[node]):
            codes[child] = codes[len(counts) + node] * np.uint64(2) + np.uint64(bit)
            lengths[child] = lengths[len(counts) + node] + 1
    return codes[: len(counts)], lengths[: len(counts)]


@dataclass
class Reader:
    """What is known of words before their contexts are counted: the frequent ones, in order, and all codes."""

    words: pa.StringArray
    codes: np.ndarray  # the last one is that of rare words
    lengths: np.ndarray
    bits: int  # of a slot's number

    def ranks(self, words: pa.Array) -> np.ndarray:
        """The place of each word among the frequent ones, or the number of these for a rare word."""
        return pc.fill_null(pc.index_in(words, value_set=self.words), len(self.words)).to_numpy(zero_copy_only=False).astype(np.int64)


@dataclass
class Mix:
    logits: np.ndarray  # by predictor and slot
    levels: np.ndarray  # by slot of the predictor that knows the word before
    weights: np.ndarray  # by gate and input
    refined: np.ndarray  # by the bit's place (8) and step: the probability of a set bit


def _contexts(ranks: np.ndarray, place: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Hashes of what each predictor knows: the class alone, with one and two words before, and with how frequent these are."""
    own = classes.astype(np.uint64) + np.uint64(1)
    before = [np.where(place >= k, np.roll(ranks, k) + 1, 0).astype(np.uint64) for k in (1, 2)]
    sizes = [np.frexp(x.astype(np.float32))[1].astype(np.uint64) for x in before]
    one = own * _K2 + before[0]
    kinds = ((own << np.uint64(8)) + sizes[0]) * np.uint64(32) + sizes[1]
    return np.stack([own * _K1, one * _K1 + np.uint64(1), (one * _K2 + before[1]) * _K1 + np.uint64(2), kinds * _K1 + np.uint64(3)])


def _decisions(reader: Reader, ranks: np.ndarray, contexts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each place in the codes: the tokens that have a bit there, these bits, and the slots of the predictors."""
    # Tokens with long codes come first, so those that still have bits are always the first ones.
    order = np.argsort(-reader.lengths[ranks].astype(np.int8), kind="stable")
    codes, lengths, contexts = reader.codes[ranks[order]], reader.lengths[ranks[order]].astype(np.uint64), contexts[:, order]
    with_bits = len(ranks) - np.cumsum(np.bincount(reader.lengths[ranks], minlength=1))
    for place, n in enumerate(with_bits[:-1].tolist()):
        begun = codes[:n] >> (lengths[:n] - np.uint64(place + 1))
        node = (begun >> np.uint64(1)) * _K2
        slots = contexts[:, :n] ^ node
        slots *= _K1
        slots >>= np.uint64(64 - reader.bits)
        yield min(place, 7), order[:n], (begun & np.uint64(1)).view(np.int64), slots.view(np.int64)


def _logits(counts: np.ndarray) -> np.ndarray:
    return np.log((counts[:, 1] + np.float32(0.4)) / (counts[:, 0] + np.float32(0.4)))


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -13, 13)))


def _step(logit: np.ndarray) -> np.ndarray:
    return ((np.clip(logit, -8, 8) + 8) * ((REFINED - 1) / 16) + 0.5).astype(np.int64)


class Learner:
    """Counts and weights of one task."""

    def __init__(self, reader: Reader):
        self.reader = reader
        # Clear bits are counted in the low half of a cell and set ones in the high half, so a slot is looked up once.
        self.counts = np.zeros((PREDICTORS, 1 << reader.bits), "<i8")
        self.shape = np.zeros((GATES, INPUTS, INPUTS)) + np.eye(INPUTS)
        self.weights = np.full((GATES, INPUTS), 1 / PREDICTORS)
        self.hits = np.zeros((2, 8 * REFINED))

    def learn(self, ranks: np.ndarray, contexts: np.ndarray) -> None:
        """Predicts the tokens' bits, corrects the weights by the errors, and then counts the bits."""
        steps = list(_decisions(self.reader, ranks, contexts))
        for place, _, bit, slots in steps:
            x = np.full((INPUTS, len(bit)), 0.3, np.float32)
            for k in range(PREDICTORS):
                clear, is_set = self.counts[k].take(slots[k], mode="clip").view("<i4").reshape(-1, 2).T.astype(np.float32, order="C")
                x[k] = np.log((is_set + np.float32(0.4)) / (clear + np.float32(0.4)))
                if k == 1:
                    known = clear + is_set
            level = sum((known >= least).view(np.int8) for least in LEVELS)
            for number in range(4):
                rows = np.flatnonzero(level == number)
                if len(rows):
                    g, part, value = place * 4 + number, x.take(rows, axis=1), bit.take(rows)
                    logit = self.weights[g].astype(np.float32) @ part
                    p = _probability(logit)
                    self.hits += np.bincount((value * 8 + place) * REFINED + _step(logit), minlength=16 * REFINED).reshape(2, -1)
                    self.shape[g] += (part * (p * (1 - p))) @ part.T
                    self.weights[g] += np.linalg.solve(self.shape[g], part @ (value - p).astype(np.float32))
        for _, _, bit, slots in steps:
            one = (bit << 32) | (bit ^ 1)
            for k in range(PREDICTORS):
                np.add.at(self.counts[k], slots[k], one)

    def blocks(self) -> Iterator[tuple[int, bytes]]:
        pulled = np.einsum("gij,gj->gi", self.shape, self.weights)
        yield -1, np.concatenate([self.shape.ravel(), pulled.ravel(), self.hits.ravel()]).tobytes()
        cells = self.counts.view("<i4").reshape(PREDICTORS, -1, 2).transpose(0, 2, 1).reshape(-1)
        for at in range(0, len(cells), BLOCK):
            # Whole numbers with their low bytes first pack well.
            yield at // BLOCK, cells[at : at + BLOCK].view(np.uint8).reshape(-1, 4).T.tobytes()


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, data in zip(batch.column("block").to_pylist(), batch.column("data")):
            data = data.as_py()
            cells = np.frombuffer(data) if block < 0 else np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<i4")[:, 0].astype(np.float64)
            sums[block] = sums[block] + cells if block in sums else cells
    for block, cells in sums.items():
        data = (cells if block < 0 else cells.astype(np.float32)).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([data], pa.binary())], names=["block", "data"])


def learn_mix(texts: DataFrame, reader: Reader, classes_of: Callable[[pa.Array], np.ndarray], tokens: int) -> Mix:
    """Learns from all ``texts``, which have about ``tokens`` tokens. Tables are summed on the executors."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(reader)
        for batch in batches:
            column = batch.column("text")
            upto = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(upto):  # texts of about 8 bytes a token together
                end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + STRETCH * 8)))
                part = column.slice(at, end - at)
                at = end
                # The end of a text is the empty word, and so is what splitting leaves at white space around it.
                split = pc.ascii_split_whitespace(pc.ascii_lower(part))
                flat = pc.dictionary_encode(split.flatten())
                codes = flat.indices.to_numpy(zero_copy_only=False)
                words = reader.ranks(flat.dictionary)[codes]
                real = pc.not_equal(flat.dictionary, "").to_numpy(zero_copy_only=False)[codes]
                offsets = np.concatenate(([0], np.cumsum(real)))[split.offsets.to_numpy() - split.offsets[0].as_py()]
                ranks = np.insert(words[real], offsets[1:], reader.ranks(pa.array([""]))[0])
                for a, b, contexts in stretches(ranks, np.diff(offsets) + 1, classes_of(part)):
                    learner.learn(ranks[a:b], contexts)
        rows = list(zip(*learner.blocks()))
        for at in range(0, len(rows[0]), 16):
            yield pa.RecordBatch.from_arrays([pa.array(rows[0][at : at + 16], pa.int32()), pa.array(rows[1][at : at + 16], pa.binary())], names=["block", "data"])

    tables = texts.select("text").coalesce(max(1, tokens // LEARNED)).mapInArrow(frugal(learn), "block int, data binary")
    found = tables.repartition("block").mapInArrow(frugal(_summed), "block int, data binary").toArrow()  # as large as the tables of one task
    counts = np.zeros(PREDICTORS * 2 << reader.bits, np.float32)
    learned = np.zeros(GATES * INPUTS * (INPUTS + 1) + 16 * REFINED)
    for block, data in zip(found.column("block").to_pylist(), found.column("data")):
        if block < 0:
            learned = np.frombuffer(data.as_py())
        else:
            cells = np.frombuffer(data.as_py(), np.float32)
            counts[block * BLOCK : block * BLOCK + len(cells)] = cells
    shape, pulled, hits = np.split(learned, [GATES * INPUTS**2, GATES * INPUTS * (INPUTS + 1)])
    weights = np.linalg.solve(shape.reshape(GATES, INPUTS, INPUTS) + 1e-9 * np.eye(INPUTS), pulled.reshape(GATES, INPUTS, 1))[:, :, 0]
    hits = hits.reshape(2, 8, REFINED)
    prior = _probability(np.linspace(-8, 8, REFINED))
    counts = counts.reshape(PREDICTORS, 2, -1)
    levels = np.searchsorted(LEVELS, counts[1].sum(axis=0), side="right").astype(np.uint8)
    return Mix(_logits(counts), levels, weights.astype(np.float32), (hits[1] + 20 * prior) / (hits.sum(axis=0) + 20))


def stretches(ranks: np.ndarray, lengths: np.ndarray, classes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Parts of joined texts with their contexts, which don't reach from one text into the next."""
    starts = np.cumsum(lengths) - lengths
    for a in range(0, len(ranks), STRETCH):
        b, c = min(a + STRETCH, len(ranks)), max(a - 2, 0)
        text = np.searchsorted(starts, np.arange(c, b), side="right") - 1
        yield a, b, _contexts(ranks[c:b], np.arange(c, b) - starts[text], classes[text])[:, a - c :]


def token_logs(ranks: np.ndarray, lengths: np.ndarray, classes: np.ndarray, reader: Reader, mix: Mix) -> np.ndarray:
    """log10 of the probability of each token's code in texts of some ``lengths``, joined."""
    logs = np.zeros(len(ranks))
    for a, b, contexts in stretches(ranks, lengths, classes):
        # A token's bits are multiplied: codes are far too short for that to become too small for a number.
        order, products = np.zeros(0, np.int64), np.ones(b - a)
        for place, rows, bit, slots in _decisions(reader, ranks[a:b], contexts):
            level = mix.levels.take(slots[1], mode="clip").astype(np.int64)
            weights = mix.weights[place * 4 : place * 4 + 4].T
            logit = weights[PREDICTORS].take(level, mode="clip") * np.float32(0.3)
            for k in range(PREDICTORS):
                logit += weights[k].take(level, mode="clip") * mix.logits[k].take(slots[k], mode="clip")
            p = (_probability(logit) + mix.refined[place].take(_step(logit), mode="clip")) / 2
            products[: len(rows)] *= np.abs(1 - bit - p)
            order = order if len(order) else rows  # later rows are the first ones of these
        logs[a + order] = np.log10(products[: len(order)])
    return logs
