"""Near duplicates by SimHash fingerprints and BK-trees.

Two fingerprints within three bits of each other agree in at least two of
five bit ranges, so fingerprints are first bucketed by every pair of ranges.
Each bucket becomes a BK-tree, whose edges are keyed by the Hamming distance
between parent and child; a search follows only edges within the radius. The
trees of a batch of buckets are built and searched together, level by level.
Buckets of any size are exact: large ones are cut into shards, and each shard's
tree is searched by every other shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from flowcast.llm.buckets import split_buckets, unite, whole_groups
from flowcast.llm.components import components
from flowcast.llm.staging import staged
from flowcast.llm.workers import frugal

SEED = 42
BITS = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is in over half of their hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    n = len(words) - last
    hashes = np.fromiter(map(xxh64_intdigest, [joined[a:b] for a, b in spans], repeat(SEED)), "<u8", n)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 8192):
        block = hashes[at : at + 8192]
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed bigint, of each whole text.

    A-Z are lower-cased and words are cut at ASCII white space. A text of fewer
    words than a shingle is one shingle; one without words, or null, has
    fingerprint zero.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(x.as_py(), shingle) for x in batch.column("data")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))
    return rows.mapInArrow(frugal(scan), "doc_id bigint, bits bigint")


def bit_ranges(radius: int) -> list[int]:
    """Masks of which two numbers within ``radius`` bits agree on at least one: each covers two of radius + 2 ranges."""
    cuts = [round(BITS * k / (radius + 2)) for k in range(radius + 3)]
    ranges = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(ranges, 2)]


def bk_forest(bits: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BK-trees of many groups at once: the root of each row's group, and each node's child at each distance (or -1).

    ``group`` is sorted. A node takes the first of the rows that reach it at a
    distance as its child there; the others go on from that child.
    """
    n = len(bits)
    first = np.searchsorted(group, group)
    child = np.full((n, BITS + 1), -1, np.int32)
    rows = np.flatnonzero(first != np.arange(n))
    at = first[rows]
    while len(rows):
        distance = np.bitwise_count(bits[rows] ^ bits[at]).astype(np.int64)
        _, lead, edge = np.unique(at * (BITS + 1) + distance, return_index=True, return_inverse=True)
        child[at[lead], distance[lead]] = rows[lead]
        at = rows[lead][edge]
        going = at != rows
        rows, at = rows[going], at[going]
    return first, child


def bk_search(bits: np.ndarray, child: np.ndarray, queries: np.ndarray, roots: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position in ``queries``, node) within ``radius``, found from each query's root."""
    found_q, found_n = [], []
    q, node = np.arange(len(queries)), roots
    steps = np.arange(-radius, radius + 1)
    while len(q):
        distance = np.bitwise_count(queries[q] ^ bits[node]).astype(np.int64)
        near = distance <= radius
        found_q.append(q[near])
        found_n.append(node[near])
        edges = distance[:, None] + steps
        inside = (edges >= 0) & (edges <= BITS)
        below = np.where(inside, child[node[:, None], np.clip(edges, 0, BITS)], -1)
        row, column = np.nonzero(below >= 0)
        q, node = q[row], below[row, column].astype(np.int64)
    return np.concatenate(found_q or [q]), np.concatenate(found_n or [node])


#: Rows of a shard, and queries that go down the trees together.
SHARD, QUERIES = 2048, 1024


def linked_rows(bits: np.ndarray, group: np.ndarray, side: np.ndarray, radius: int) -> np.ndarray:
    """The first row that each row is connected to by links within its group.

    ``side`` is -1 in groups whose rows are all compared, else 0 or 1: then the
    tree holds side 0 and the rows of side 1 search it.
    """
    parent = np.arange(len(bits))
    in_tree = np.flatnonzero(side <= 0)
    if not len(in_tree):
        return parent
    first, child = bk_forest(bits[in_tree], group[in_tree])
    asking = np.flatnonzero(side != 0)
    root = np.searchsorted(group[in_tree], group[asking])
    has_tree = (root < len(in_tree)) & (group[in_tree][np.minimum(root, len(in_tree) - 1)] == group[asking])
    asking, root = asking[has_tree], root[has_tree]
    for at in range(0, len(asking), QUERIES):
        rows = asking[at : at + QUERIES]
        q, node = bk_search(bits[in_tree], child, bits[rows], root[at : at + QUERIES], radius)
        unite(parent, rows[q], in_tree[node])
    return parent


GROUP = ["mask", "value", "left", "right"]


def links_within(points: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the same ``node``s as all pairs of ``bits`` within ``radius`` do.

    ``points`` has one row per distinct fingerprint. Each bucket yields at most
    one link per member, never all its pairs.
    """
    masks = bit_ranges(radius)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("bits").bitwiseAND(F.lit(m).cast("bigint")).alias("value")) for k, m in enumerate(signed)])
    rows = points.select("node", "bits", F.explode(keys).alias("key")).select("node", "bits", "key.mask", "key.value")
    dealt = split_buckets(rows, ["mask", "value"], F.xxhash64("bits"), SHARD)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, GROUP, 50_000):
            node, bits, shard, *key = (table.column(c).to_numpy() for c in ["node", "bits", "shard", *GROUP])
            starts = np.logical_or.reduce([np.diff(k, prepend=k[:1]) != 0 for k in key])
            group = np.cumsum(starts)
            several = np.bincount(group)[group] > 1
            node, bits, shard, left, right, group = (x[several] for x in (node, bits, shard, key[2], key[3], group))
            side = np.where(left == right, -1, np.where(shard == left, 0, 1))
            parent = linked_rows(bits.view(np.uint64), group, side, radius)
            moved = parent != np.arange(len(parent))
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[parent[moved]])], names=["a", "b"])

    return dealt.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(frugal(link), "a bigint, b bigint")


def simhash_components(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: its ``fingerprint`` in hex and the smallest ``doc_id`` that links lead to.

    Fingerprints link at ``radius`` or fewer differing bits. Documents of one
    fingerprint are a class that takes part with its smallest id, so copies are
    never compared with each other. Rows that repeat an id, and null texts, are
    treated like any others; rows with a null id are fingerprinted but their
    component is that of their fingerprint. An empty table gives an empty result.
    """
    marked = staged(fingerprints(docs, shingle))
    classes = staged(marked.groupBy("bits").agg(F.min("doc_id").alias("node")))
    found = components(links_within(classes.where("node is not null"), radius))
    named = staged(
        classes.join(found, "node", "left").select(F.col("bits"), F.coalesce("component", "node").alias("component_id"))
    )
    return marked.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
