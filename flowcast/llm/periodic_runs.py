"""Stretches of words that repeat themselves within a text.

The suffixes of a text's words are sorted, and each interval of suffixes that
share their first words is split where the sharing ends. Of the two parts, each
suffix of the smaller one looks for a suffix of the other that starts as many
words before or after it as they share: the two make a square, a stretch written
twice. A square is moved to the left as far as its period goes, which gives a
whole run. Texts are searched together, by vector operations over their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

#: Bytes of text that are searched together, and suffixes that look for partners together.
SLICE, LOOKS = 4 << 20, 1 << 20


def sorted_suffixes(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of many texts in order, and each suffix's place in it.

    ``codes`` numbers the words, with no number in two texts; ``ends`` holds the
    end of each word's text. Sorted prefixes double in length until all differ.
    """
    n = len(codes)
    order = np.argsort(codes)
    slots = np.arange(n)
    place = np.empty(n, np.int64)
    keys, step = codes[order], 1
    group = np.zeros(n, np.int64)
    while len(slots):
        # Suffixes of one group share a place, the first slot of the group.
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (group[1:] != group[:-1]))))
        sizes = np.diff(starts, append=len(slots))
        place[order[slots]] = np.repeat(slots[starts], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        suffixes = order[slots]
        after = suffixes + step
        inside = after < ends[suffixes]
        keys = np.where(inside, place[np.where(inside, after, 0)] + 1, 0)
        group = place[suffixes]
        sorting = np.argsort(group * (n + 1) + keys)
        order[slots], keys, group = suffixes[sorting], keys[sorting], group[sorting]
        step *= 2
    return order, place


def shared_length(codes: np.ndarray, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on are the same, going right (``step`` 1) or left (-1)."""
    length = np.zeros(len(a), np.int64)
    n = len(codes)
    going = np.arange(len(a))
    for _ in range(16):
        x, y = a[going] + step * length[going], b[going] + step * length[going]
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
        going, x, y = going[inside], x[inside], y[inside]
        going = going[codes[x] == codes[y]]
        length[going] += 1
        if not len(going):
            return length
    for i in going.tolist():
        # Few pairs share more; they are compared in blocks that double in size.
        size = 64
        while True:
            x, y = int(a[i] + step * length[i]), int(b[i] + step * length[i])
            room = min(size, n - max(x, y)) if step == 1 else min(size, min(x, y) + 1)
            if room <= 0:
                break
            left, right = (codes[x : x + room], codes[y : y + room]) if step == 1 else (codes[x - room + 1 : x + 1][::-1], codes[y - room + 1 : y + 1][::-1])
            differ = left != right
            first = int(np.argmax(differ))
            if differ[first]:
                length[i] += first
                break
            length[i] += room
            size *= 2
    return length


def shared_with_last(codes: np.ndarray, ends: np.ndarray, order: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The number of words that each suffix in ``order`` shares with the one before it.

    A suffix whose previous word also precedes its neighbour shares one word less
    than the suffix from that word, so only the others are compared.
    """
    n = len(codes)
    last = np.where(place > 0, order[place - 1], -1)
    words = np.arange(n)
    known = (words > 0) & (last > 0) & (ends == ends[last]) & (ends == ends[words - 1])
    known[known] = codes[words[known] - 1] == codes[last[known] - 1]
    compared = np.flatnonzero(~known)
    shared = np.zeros(n, np.int64)
    some = compared[last[compared] >= 0]
    shared[some] = shared_length(codes, some, last[some], 1)
    origin = np.maximum.accumulate(np.where(known, 0, words))
    return (shared[origin] - (words - origin))[order]


def interval_sides(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place that shares words with the one before: where the interval that it splits begins and ends.

    An interval is split by the first of the places that share least in it.
    """
    begins, ends = [0] * len(shared), [len(shared)] * len(shared)
    open_at, depths = [0], [0]
    for at, depth in enumerate(shared.tolist()):
        while depths[-1] > depth:
            depths.pop()
            ends[open_at.pop()] = at
        if depth:
            begins[at] = open_at[-1]
            open_at.append(at)
            depths.append(depth)
        else:
            open_at[0] = at
    return np.array(begins, np.int64), np.array(ends, np.int64)


def squares(order: np.ndarray, place: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each stretch that is written twice and can't be moved to the right."""
    begins, ends = interval_sides(shared)
    at = np.flatnonzero(shared)
    begin, end, depth = begins[at], ends[at], shared[at]
    left = at - begin <= end - at
    sizes = np.where(left, at - begin, end - at)
    first, other, other_end = np.where(left, begin, at), np.where(left, at, begin), np.where(left, end, at)
    upto = np.cumsum(sizes)
    starts, periods = [], []
    done = 0
    while done < len(at):
        stop = max(done + 1, int(np.searchsorted(upto, (upto[done - 1] if done else 0) + LOOKS)))
        split = np.repeat(np.arange(done, stop), sizes[done:stop])
        within = np.arange(len(split)) - np.repeat(upto[done:stop] - sizes[done:stop] - (upto[done - 1] if done else 0), sizes[done:stop])
        suffix = order[first[split] + within]
        for shift in (depth[split], -depth[split]):
            partner = suffix + shift
            inside = (partner >= 0) & (partner < len(order))
            there = place[np.where(inside, partner, 0)]
            found = inside & (there >= other[split]) & (there < other_end[split])
            starts.append(np.minimum(suffix, partner)[found])
            periods.append(depth[split][found])
        done = stop
    return np.concatenate(starts or [at]), np.concatenate(periods or [at])


def whole_runs(codes: np.ndarray, starts: np.ndarray, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of the runs that squares lie in, each once."""
    ends = starts + 2 * periods
    sorting = np.lexsort((periods, ends))
    ends, periods = ends[sorting], periods[sorting]
    found = [(ends[:0],) * 3]
    while len(ends):
        lead = np.concatenate(([True], ends[1:] != ends[:-1]))
        end, period = ends[lead], periods[lead]
        length = 2 * period + shared_length(codes, end - 2 * period - 1, end - period - 1, -1)
        found.append((end - length, length, period))
        # A square of several periods of a run is part of that run.
        of = np.cumsum(lead) - 1
        others = (periods % period[of] != 0) | (2 * periods > length[of])
        ends, periods = ends[others], periods[others]
    start, length, period = map(np.concatenate, zip(*found))
    sorting = np.lexsort((period, start))
    return start[sorting], length[sorting], period[sorting]


def text_runs(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of at least two periods, by start and period. See ``sorted_suffixes`` for the arguments."""
    order, place = sorted_suffixes(codes, ends)
    return whole_runs(codes, *squares(order, place, shared_with_last(codes, ends, order, place)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        upto = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(upto):
            end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + SLICE)))
            yield batch.slice(at, end - at)
            at = end


SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def periodic_runs(docs: DataFrame, least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """``doc_id``, ``n_words``, the ``runs`` of each text by start and period, and the ``collapsed`` text.

    Words are cut at ASCII white space and numbered from 0. A run is a stretch of
    ``least_words`` or more whose words repeat those ``period`` before them, with
    the smallest period and as long as possible; it holds ``least_repeats`` or
    more periods. The collapsed text keeps the first period of each run, but
    for words that another run drops, and has one space between words.

    A null text counts as empty: it has no words and no runs. Each row is
    searched on its own, so repeated and null ids change nothing. Other columns
    are ignored; an empty table gives an empty result. Memory grows with the
    longest text.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            split = pc.ascii_split_whitespace(batch.column("text"))
            words, text = split.flatten(), pc.list_parent_indices(split)
            filled = pc.not_equal(words, "")
            words, text = words.filter(filled), text.filter(filled).to_numpy().astype(np.int64)
            sizes = np.bincount(text, minlength=len(batch))
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            coded = pc.dictionary_encode(words)
            codes = coded.indices.to_numpy().astype(np.int64) + text * len(coded.dictionary)
            start, length, period = text_runs(codes, bounds[1:][text])
            long = length >= np.maximum(least_words, least_repeats * period)
            start, length, period = start[long], length[long], period[long]

            dropped = np.zeros(len(codes) + 1, np.int64)
            np.add.at(dropped, start + period, 1)
            np.add.at(dropped, start + length, -1)
            kept = np.cumsum(dropped)[:-1] == 0
            lines = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(kept)))[bounds].astype(np.int32), words.filter(pa.array(kept)))
            of = np.searchsorted(bounds, start, side="right") - 1
            each = pa.StructArray.from_arrays([pa.array(x) for x in (start - bounds[of], length, period)], fields=list(run))
            runs = pa.ListArray.from_arrays(np.searchsorted(of, np.arange(len(batch) + 1)).astype(np.int32), each)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), runs, pc.binary_join(lines, " ")],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(search, SCHEMA)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with the most periods, and digests of all runs and of the collapsed text."""

    def more(best: Column, x: Column) -> Column:
        return F.when(best.isNull() | (x["length"] * best["period"] > best["length"] * x["period"]), x).otherwise(best)

    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    return periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.aggregate("runs", none, more).alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "best.*",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
