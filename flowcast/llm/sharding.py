"""Even shards that keep linked documents together, by balanced label propagation.

Documents start in shards dealt out evenly. In each round linked documents ask
for the shard where most of their group is. Moves are granted where shards can
exchange documents: linked ones that ask for each other's places, also around
several shards, or an unlinked one that leaves for the shard that lost one. So
shard counts never change, and rounds go on until no wish can be granted.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, functions as F

from flowcast.llm.numbering import numbered
from flowcast.llm.staging import staged

#: In place of a target: the document may go anywhere.
LOOSE = -1
#: Rounds in a row, each with other choices between equal shards, that grant nothing before wishes are given up.
IDLE = 3


def described(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes and 16 for the row), ``text_crc32`` and ``link``, equal for equal texts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("bigint"),
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("link"),
    )


def _propose(rows: DataFrame, capacity: int, turn: int) -> DataFrame:
    """The shards where the members of each group should be: those that hold most of it, as many as it fills.

    ``turn`` decides between shards that hold equally many.
    """
    held = rows.where("link is not null").groupBy("link", "shard").agg(F.count("*").alias("n"))
    best = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), F.xxhash64("link", "shard", F.lit(turn)).alias("tie"), F.col("shard"))))
    groups = held.groupBy("link").agg(best.alias("best"), F.sum("n").alias("members"))  # at most one entry per shard
    fills = F.ceil(F.col("members") / capacity).cast("int")
    return groups.select(F.col("link").alias("_link"), F.transform(F.slice("best", F.lit(1), fills), lambda x: x["shard"]).alias("homes"))


def _grant(asked: dict[int, dict[int, int]], free: dict[int, int], granted: Counter, sent: Counter) -> None:
    """Moves wishes from ``asked`` to ``granted`` where each shard gets back as many documents as it gives.

    Wishes are granted in closed circles of shards, and in chains whose last
    shard sends ``free`` documents to the first, which are added to ``sent``.
    """
    left = {a: dict(targets) for a, targets in asked.items()}
    for start in asked:
        path = [start]
        while path:
            at = path[-1]
            target = next(iter(left.get(at, ())), None)
            if len(path) > 1 and free.get(at):
                steps, n = path, free[at]
            elif target in path:
                steps, n = [*path[path.index(target) :], target], sys.maxsize
            elif target is not None:
                path.append(target)
                continue
            else:  # no way leads on from here
                path.pop()
                if path:
                    del left[path[-1]][at]
                continue
            pairs = list(zip(steps, steps[1:]))
            n = min(n, *(left[a][b] for a, b in pairs))
            for a, b in pairs:
                granted[a, b] += n
                for table in (left, asked):
                    table[a][b] -= n
                    if not table[a][b]:
                        del table[a][b]
            if steps is path:
                free[at] -= n
                sent[at, start] += n
            path = [start]


def _round(rows: DataFrame, capacity: int, turn: int) -> tuple[DataFrame, int, int]:
    """The documents after one round of moves, how many wishes there were, and how many were granted; counts per shard stay as they are."""
    homes = staged(_propose(rows, capacity, turn))
    choice = F.element_at("homes", (F.pmod(F.xxhash64("doc_id"), F.size("homes")) + 1).cast("int"))
    wishes = rows.join(homes, rows["link"] == homes["_link"], "left").withColumn(
        "target", F.when(F.col("link").isNull(), LOOSE).when(F.col("homes").isNotNull() & ~F.array_contains("homes", F.col("shard")), choice)
    )
    wishes = staged(wishes.drop("_link", "homes"))

    asked: dict[int, dict[int, int]] = defaultdict(dict)
    free: dict[int, int] = {}
    for shard, target, n in wishes.where("target is not null").groupBy("shard", "target").agg(F.count("*")).collect():  # at most one row per two shards
        if target == LOOSE:
            free[shard] = n
        else:
            asked[shard][target] = n
    wanted = sum(sum(targets.values()) for targets in asked.values())
    granted, sent = Counter(), Counter()
    for loose in ({}, free):  # documents that ask for each other's shards need no unlinked ones
        _grant(asked, loose, granted, sent)
    if not granted:
        return rows, wanted, 0

    # Who moves: the first of those that ask for the same, and unlinked ones in turn.
    plan, first = [(a, b, 0, n, b) for (a, b), n in granted.items()], Counter()
    for (a, b), n in sent.items():
        plan.append((a, LOOSE, first[a], first[a] + n, b))
        first[a] += n
    moves = F.broadcast(rows.sparkSession.createDataFrame(plan, "shard int, target int, first bigint, end bigint, to int"))
    asking = numbered(staged(wishes.where("target is not null")), ["shard", "target"], "turn").alias("d")
    same = [F.col(f"d.{c}") == moves[c] for c in ("shard", "target")]
    moved = asking.join(moves, [*same, F.col("turn") >= moves["first"], F.col("turn") < moves["end"]], "left")
    moved = moved.select(*(F.coalesce("to", "d.shard").alias(c) if c == "shard" else F.col(f"d.{c}") for c in rows.columns))
    return staged(wishes.where("target is null").select(*rows.columns).unionAll(moved)), wanted, sum(granted.values())


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """One row per document with its ``shard`` and its ``slot`` there, gapless from 0.

    Shard counts are at most one apart. Documents with equal texts are linked and
    end up together, but for the few groups that even counts leave no room for;
    a group larger than a shard fills as many as it needs. A
    null text counts as empty. Rows that repeat an id are placed each; extra
    columns are ignored; an empty table gives an empty result.
    """
    rows = staged(described(docs))
    linked = staged(rows.groupBy(F.col("link").alias("_link")).agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    alone = rows.join(linked, rows["link"] == linked["_link"], "left").withColumn("link", F.col("_link")).drop("_link")
    dealt = numbered(staged(alone), [], "number")
    state = staged(dealt.withColumn("shard", F.pmod("number", F.lit(shards)).cast("int")).drop("number"))
    capacity = max(1, state.count() // shards)
    turn = idle = 0
    while idle < IDLE:
        state, wanted, granted = _round(state, capacity, turn)
        if not wanted:
            break
        turn, idle = turn + 1, 0 if granted else idle + 1
    return numbered(state, ["shard"], "slot").withColumn("law", F.lit("rows"))
