"""Packing documents into training sequences of several context sizes.

Documents are routed to tiers by length. A tier's window opens with one of its
longest documents, its gap is filled with shorter ones, and one document is cut
where nothing fits, so windows are full. Each task packs the documents that it
reads: nothing is shuffled, and a rerun gives the same sequences.
"""

from __future__ import annotations

import re
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from flowcast.llm.words import WordIndex
from flowcast.llm.workers import frugal

#: Sequences of a step hold this many tokens together, whatever their context size.
STEP_TOKENS = 65536
#: Documents that wait to be packed together, and bytes of text and new words that are tokenized together.
POOL, SLICE, WORDS = 2048, 2 << 20, 4096

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, context int, step bigint, ids binary"


class WordIds:
    """Token ids of words, kept for the next texts: each word is encoded once.

    At most ``most`` words are kept; then the memory starts anew, which changes
    no result.
    """

    def __init__(self, tokenizer, most: int = 1_000_000):
        self.tokenizer, self.most = tokenizer, most
        # Texts to leave as they are; special tokens are known by their exact letters.
        special = [re.escape(x.content) for x in tokenizer.get_added_tokens_decoder().values()]
        self.exact = "|".join([r"[\p{M}İ]", *(f"(?i:{x})" for x in special)])
        self._forget()

    def _forget(self) -> None:
        self.index = WordIndex()
        self.ids = np.empty(0, "<u4")
        self.lengths = np.empty(0, np.int64)

    def rows(self, words: pa.StringArray) -> np.ndarray:
        """The place of each word in ``lengths``; its ids are at the same place of ``ids``."""
        if len(self.index.words) > self.most:
            self._forget()
        coded = pc.dictionary_encode(words)
        places, new = self.index.places(coded.dictionary)
        if len(new):
            ids, lengths = [self.ids], [self.lengths]
            # The tokenizer returns far more than ids, so few words are encoded at a time.
            for at in range(0, len(new), WORDS):
                encoded = [x.ids for x in self.tokenizer.encode_batch(new[at : at + WORDS].to_pylist(), add_special_tokens=False)]
                lengths.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
                ids.append(np.fromiter(chain.from_iterable(encoded), "<u4", int(lengths[-1].sum())))
            self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        return places[coded.indices.to_numpy(zero_copy_only=False)]


def words_apart(texts: pa.StringArray, exact: str) -> pa.StringArray:
    """Texts that have the same tokens, with fewer distinct words: in lower case, and without full stops and commas at their ends.

    Texts in which the pattern ``exact`` is found stay as they are. It finds combining marks, as a mark may join its
    letter in one case only, a dotted capital I, whose lower case ends in such a mark, and special tokens in any case.
    """
    plain = pc.ascii_lower(pc.replace_substring_regex(texts, r"(\pL)([.,])(\s|$)", r"\1 \2\3"))
    return pc.if_else(pc.match_substring_regex(texts, exact), texts, plain)


def tokenized(texts: pa.StringArray, vocabulary: WordIds, end: int) -> list[np.ndarray]:
    """The token ids of each text, then ``end``.

    The tokenizer ignores case and separates words at white space and between
    letters and punctuation, so texts are put together from the ids of words.
    """
    words = pc.ascii_split_whitespace(words_apart(texts, vocabulary.exact))
    rows = vocabulary.rows(words.flatten())
    each = vocabulary.lengths[rows]
    upto = np.cumsum(each)
    starts = np.cumsum(vocabulary.lengths) - vocabulary.lengths
    ids = vocabulary.ids[np.repeat(starts[rows] - (upto - each), each) + np.arange(upto[-1] if len(upto) else 0)]
    offsets = words.offsets.to_numpy()
    bounds = np.concatenate(([0], upto))[offsets - offsets[0]]
    return [np.append(ids[a:b], np.uint32(end)).astype("<u4") for a, b in zip(bounds[:-1], bounds[1:])]


#: The words that this worker process knows, by the tokenizer's description.
_KNOWN: dict[str, WordIds] = {}


def _vocabulary(description: str) -> WordIds:
    if description not in _KNOWN:
        from tokenizers import Tokenizer

        _KNOWN.clear()
        _KNOWN[description] = WordIds(Tokenizer.from_str(description))
    return _KNOWN[description]


class Packer:
    """Packs pieces of documents into full windows; ``rows`` holds the pieces that have their place."""

    def __init__(self, context: int, first_id: int):
        self.context, self.next_sequence, self.next_step = context, first_id, first_id
        self.pool: list[tuple] = []  # (length, number, doc_id, start, ids, tokens of the document), by length
        self.number = self.waiting = 0
        self.rows: list[tuple] = []
        self.steps: dict[int, list[int]] = defaultdict(lambda: [0, 0])  # by context size: places left in its step, the step

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        full = len(ids) // self.context * self.context
        for start in range(0, full, self.context):
            self._window([(self.context, 0, doc_id, start, ids[start : start + self.context], len(ids))], self.context)
        if full < len(ids):
            self._wait(doc_id, full, ids[full:].copy(), len(ids))
        if len(self.pool) > POOL:
            self.pack(least=self.context * 64)

    def _wait(self, doc_id: int | None, start: int, ids: np.ndarray, tokens: int) -> None:
        self.number += 1
        self.waiting += len(ids)
        insort(self.pool, (len(ids), self.number, doc_id, start, ids, tokens))

    def _take(self, at: int) -> tuple:
        self.waiting -= self.pool[at][0]
        return self.pool.pop(at)

    def _fill(self, size: int) -> None:
        """A window of exactly ``size`` tokens: the longest documents that fit, then a part of the shortest one left."""
        window, gap = [], size
        while gap:
            at = bisect_right(self.pool, gap, key=lambda x: x[0]) - 1
            if at >= 0:
                piece = self._take(at)
            else:
                length, _, doc_id, start, ids, tokens = self._take(0)
                piece = (gap, 0, doc_id, start, ids[:gap], tokens)
                self._wait(doc_id, start + gap, ids[gap:], tokens)
            window.append(piece)
            gap -= piece[0]
        self._window(window, size)

    def pack(self, least: int) -> None:
        """Fills windows while at least ``least`` tokens wait; at 1, the last ones get windows of ever smaller size."""
        while self.waiting >= max(least, self.context):
            tier = self.context
            while tier // 2 >= max(256, self.pool[-1][0]):
                tier //= 2
            self._fill(tier)
        while least == 1 and self.waiting:
            self._fill(1 << (self.waiting.bit_length() - 1))

    def _window(self, pieces: list[tuple], size: int) -> None:
        step = self.steps[size]
        if not step[0]:
            step[:] = [max(1, STEP_TOKENS // size), self.next_step]
            self.next_step += 1
        step[0] -= 1
        offset = 0
        for length, _, doc_id, start, ids, tokens in pieces:
            self.rows.append((doc_id, start, length, tokens, self.next_sequence, offset, size, step[1], ids.tobytes()))
            offset += length
        self.next_sequence += 1


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose texts have about SLICE bytes together."""
    for batch in batches:
        upto = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(upto):
            end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + SLICE)))
            yield batch.slice(at, end - at)
            at = end


def pack_documents(docs: DataFrame, tokenizer_file: str, context: int = 4096, end: int = 2) -> DataFrame:
    """Pieces of documents with their place in sequences, and their token ids (``ids``, little-endian 32-bit).

    ``start`` is a piece's first token in its document of ``doc_tokens``, ``offset``
    its first token in the sequence ``sequence_id`` of ``context`` tokens; sequences
    of a ``step`` have one size and together about STEP_TOKENS tokens. ``context``
    is a power of two. All windows are full: what a task has left at the end goes
    into windows of smaller powers of two. The file describes a tokenizer that
    ignores case and white space (see ``tokenized``); the driver reads it.

    A null or empty text is one token, its end. Rows that repeat an id are packed
    each; extra columns are ignored; an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        description = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(context, TaskContext.get().partitionId() << 40)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("context", pa.int32()), ("step", pa.int64()), ("ids", pa.binary())])

        def packed() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in _slices(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenized(batch.column("text"), _vocabulary(description), end)):
                packer.add(doc_id, ids)
            if packer.rows:
                yield packed()
        packer.pack(least=1)
        if packer.rows:
            yield packed()

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text"), F.lit("")).alias("text")).mapInArrow(frugal(pack), PIECES)
