"""Repairs conversations at the least cost.

Rows of a conversation are kept, given another role or deleted, and missing
turns are inserted, until an optional system turn is followed by user and
assistant in turns. The cheapest edits are a shortest path through a lattice of
rows and last roles. It is searched from both ends; where the two searches
meet, all equally cheap paths are finished, and the first in the alphabet wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from flowcast.llm.staging import staged

#: States of a repaired conversation: nothing yet, or the initial of its last role.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The speaker that can be put after each state, by a new role or an inserted turn.
SPEAKS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: A row is written as the initial of its role, "x" if that is no known one, in upper case if
#: the text is truncated, or as "-" if the row must go.
MUST_GO = "-"


def row_edits(code: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, next state, cost) of each way to treat a row after ``state``."""
    edits = [("D", state, DELETE_COST)]
    if code != MUST_GO:
        extra = TRUNCATED_COST if code.isupper() else 0
        if code.lower() in FOLLOWS[state]:
            edits.append(("K", FOLLOWS[state][code.lower()], extra))
        edits.append(("R", SPEAKS[state], REROLE_COST + extra))
    return edits


_CODES = "suaxSUAX" + MUST_GO
_AFTER = {(c, q): row_edits(c, q) for c in _CODES for q in FOLLOWS}
_BEFORE = {(c, q): [(p, cost) for p in FOLLOWS for _, to, cost in row_edits(c, p) if to == q] for c in _CODES for q in FOLLOWS}


def _onward(codes: str, node: int) -> list[tuple[str, int, int]]:
    """(edit, node, cost) of the edges out of a node; a node is four times the rows treated, plus the state."""
    row, state = divmod(node, 4)
    edges = [("I", row * 4 + SPEAKS[state], INSERT_COST)]
    if row < len(codes):
        edges += [(edit, row * 4 + 4 + to, cost) for edit, to, cost in _AFTER[codes[row], state]]
    return edges


def _backward(codes: str, node: int) -> list[tuple[str, int, int]]:
    row, state = divmod(node, 4)
    edges = [("I", row * 4 + q, INSERT_COST) for q, to in SPEAKS.items() if to == state]
    if row:
        edges += [("", row * 4 - 4 + q, cost) for q, cost in _BEFORE[codes[row - 1], state]]
    return edges


@lru_cache(1 << 14)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost of a repair and, of the edits that reach it, the initials that come first in the alphabet.

    Takes time and memory in proportion to the number of rows.
    """
    ends = [len(codes) * 4 + q for q in COMPLETE]
    heaps = [[(0, START)], [(0, -end) for end in ends]]
    reached = [{START: 0}, dict.fromkeys(ends, 0)]
    settled: list[dict[int, int]] = [{}, {}]
    best = min((0 for end in ends if end == START), default=1 << 60)
    # Going on while the sum equals the best cost settles every node of every cheapest path from one end.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heappop(heaps[side])
        node = abs(node)
        if node in settled[side]:
            continue
        settled[side][node] = cost
        for _, to, more in (_backward if side else _onward)(codes, node):
            if cost + more < reached[side].get(to, 1 << 60):
                reached[side][to] = cost + more
                heappush(heaps[side], (cost + more, -to if side else to))
                best = min(best, cost + more + reached[1 - side].get(to, 1 << 60))
    # Costs to the end, for the nodes that only the search from the start has settled. Edges lead to nodes settled later.
    left = dict.fromkeys(ends, 0) | settled[1]
    for node in reversed(settled[0]):
        if node not in left:
            left[node] = min(more + left.get(to, 1 << 60) for _, to, more in _onward(codes, node))
    audit, node = [], START
    while node not in ends or left[node]:
        edit, node = min((edit, to) for edit, to, more in _onward(codes, node) if more + left.get(to, 1 << 60) == left[node])
        audit.append(edit)
    return best, "".join(audit)


def repaired_turns(codes: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """For each turn of the repaired conversation: its row, if it wasn't inserted, and its new role, if it got one."""
    row, state = 0, START
    for edit in audit:
        if edit == "K":
            state = FOLLOWS[state][codes[row].lower()]
            yield row, None
        elif edit != "D":
            state = SPEAKS[state]
            yield None if edit == "I" else row, ROLES[state]
        row += edit != "I"


PLAN = "conv_id bigint, cost bigint, audit string, turns array<struct<row:int,role:string>>"


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.struct([("row", pa.int32()), ("role", pa.string())])
    for batch in batches:
        codes = batch.column("codes").to_pylist()
        costs, audits = zip(*map(cheapest_edits, codes))
        turns = [[{"row": row, "role": role} for row, role in repaired_turns(c, a)] for c, a in zip(codes, audits)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(costs, pa.int64()), pa.array(audits), pa.array(turns, pa.list_(turn))],
            names=["conv_id", "cost", "audit", "turns"],
        )


def judged_rows(rows: DataFrame) -> DataFrame:
    """The rows of each conversation, numbered from 0 as ``row``, with their first ``fault`` and their ``code``.

    They come by turn number, those without one first, then by role and text. A
    null role or text counts as one space. A row is blank without any word, a
    duplicate if an earlier row has its role and text, and truncated if its last
    word doesn't end in a full stop, exclamation or question mark.
    """

    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)

    told = rows.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), filled("role"), filled("text"))
    ordered = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("row")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(ordered), initial)
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (
        told.select(
            "*",
            (F.row_number().over(ordered) - 1).alias("row"),
            F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
            F.coalesce(F.col("turn") != F.lag("turn").over(ordered), F.col("turn").isNotNull()).alias("new_turn"),
        )
        .withColumn("fault", fault)
        .withColumn("code", F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    )


def repair_plans(judged: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the ``cost`` and ``audit`` of its repair and the ``turns`` left.

    Only one letter per row is gathered, no text.
    """

    def number(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    letters = F.array_sort(F.collect_list(F.struct("row", "code")))
    faulty = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - number(F.col("new_turn")), F.lit(0)).alias("gaps"),
        *[number(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        number(F.col("illegal")).alias("illegal"),
        F.array_join(F.transform(letters, lambda x: x["code"]), "").alias("codes"),
    )
    stored = staged(faulty)
    plans = stored.select("conv_id", "codes").mapInArrow(_plans, PLAN).withColumnRenamed("conv_id", "id")
    return stored.join(plans, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id", "codes")


def repaired_rows(judged: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0, ``role`` and ``text``; inserted turns are empty."""
    turns = plans.select(F.col("conv_id").alias("id"), F.posexplode("turns").alias("place", "new"))
    same = F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("row") == F.col("new.row"))
    return turns.join(judged.select("conv_id", "row", "role", "text"), same, "left").select(
        F.col("id").alias("conv_id"), "place", F.coalesce("new.role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of rows that come conversation by conversation; only one row is held at a time."""
    at: tuple[int | None] | None = None
    digest = hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([at[0]], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

    for batch in batches:
        for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
            if at == (conv_id,):
                digest.update(b"\n")
            else:
                if at:
                    yield row()
                at, digest = (conv_id,), hashlib.sha256()
            digest.update(line.as_py())
    if at:
        yield row()


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns of each of ``conversations``.

    Those without rows have no faults and nothing to repair. Conversations with
    a null id are one. Repeated rows are duplicates; other columns are ignored;
    without conversations the result is empty.
    """
    judged = staged(judged_rows(rows))
    plans = staged(repair_plans(judged))
    lines = repaired_rows(judged, plans).select("conv_id", "place", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    digests = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line").mapInArrow(_digests, "conv_id bigint, sha256 string")
    wanted = conversations.select(F.col("conv_id").cast("bigint")).distinct().alias("w")
    joined = wanted.join(plans.alias("p"), F.col("w.conv_id").eqNullSafe(F.col("p.conv_id")), "left").join(
        digests.alias("d"), F.col("w.conv_id").eqNullSafe(F.col("d.conv_id")), "left"
    )
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return joined.select(
        "w.conv_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
