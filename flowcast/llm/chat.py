"""Conversations of any known layout as one training text each.

The nested field paths of a table are hashed, and the hashes select the
declarative mappings that turn its rows into canonical turns; a row follows the
first one whose fields it fills. Turns are then
written with control strings around them; control strings inside texts are
escaped so that the output can be read back exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F, types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "</s>"

# One backslash more between the first and the next characters of what could be read as a control string,
# of this template or of other common ones; reading takes it away again.
_OPENS, _GOES_ON = r"(<|\[)", r"(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _OPENS + r"(\\*)" + _GOES_ON, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _OPENS + r"\\(\\*)" + _GOES_ON, "$1$2$3")


@dataclass(frozen=True)
class Layout:
    """Field paths by which a layout is known, and the SQL expression of its turns.

    With ``order``, a table has a row per turn: the expression gives one turn,
    and the turns of an id are put together in that order.
    """

    paths: tuple[str, ...]
    turns: str
    order: str = ""

    @property
    def fingerprint(self) -> str:
        return _digest(set(self.paths))


_SHARED_ROLES = "CASE {0} WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE {0} END"

LAYOUTS = (
    Layout(("messages[].role", "messages[].content"), "transform(messages, m -> struct(m.role AS role, m.content AS text))"),
    Layout(("conversations[].from", "conversations[].value"), f"transform(conversations, m -> struct({_SHARED_ROLES.format('m.`from`')} AS role, m.value AS text))"),
    Layout(("turn", "role", "text"), "struct(role, text)", order="turn"),
    Layout(
        ("instruction", "input", "output"),
        "array(struct('user' AS role, concat_ws('\\n', instruction, nullif(input, '')) AS text), struct('assistant' AS role, output AS text))",
    ),
    Layout(("prompt", "response"), "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))"),
    Layout(("prompt", "completion"), "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))"),
)


def field_paths(kind: T.DataType, at: str = "") -> set[str]:
    """Paths of all leaves of a schema, such as ``messages[].role``."""
    if isinstance(kind, T.StructType):
        return set().union(*(field_paths(f.dataType, f"{at}.{f.name}" if at else f.name) for f in kind.fields))
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    return {at}


def _digest(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def layouts_of(schema: T.StructType) -> list[Layout]:
    """All layouts whose fingerprint the schema has, leaving out columns that are not their own."""
    paths = field_paths(schema)
    found = [layout for layout in LAYOUTS if _digest(paths & set(layout.paths)) == layout.fingerprint]
    if not found:
        raise ValueError(f"no layout for the fields {', '.join(sorted(paths))}")
    return found


def _filled(layout: Layout) -> Column:
    """Whether a row has anything in a layout's columns."""
    lists = {path.split("[]")[0] for path in layout.paths if "[]" in path}
    single = {path for path in layout.paths if "[]" not in path}
    return F.greatest(F.lit(False), *(F.size(x) > 0 for x in sorted(lists)), *(F.col(x).isNotNull() for x in sorted(single)))


def canonical_turns(rows: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """``conv_id`` and ``turns``, an array of role and text, for each conversation of a table in a known layout.

    Where a table has the columns of several layouts, each row follows the first
    one in which it has a value, or the first of all if it has none. A table with
    a row per turn follows that layout alone. A null role or text counts as
    empty, null turns as none. Turns without a number come first, those with equal
    numbers in order of role and text, and repeated rows stay. Other columns are
    ignored. An empty table gives an empty result.
    """
    found = layouts_of(rows.schema)
    layout = found[0]
    turns = F.expr(layout.turns)
    if len(found) > 1 and not layout.order:
        turns = F.coalesce(*(F.when(_filled(x), F.expr(x.turns)) for x in found if not x.order), turns)
    if layout.order:
        entries = F.array_sort(F.collect_list(F.struct(F.expr(layout.order).alias("place"), turns.alias("turn"))))
        turned = rows.groupBy(F.col(conv_id).alias("conv_id")).agg(F.transform(entries, lambda x: x["turn"]).alias("turns"))
    else:
        turned = rows.select(F.col(conv_id).alias("conv_id"), F.coalesce(turns, F.expr("array()")).alias("turns"))
    filled = F.transform("turns", lambda x: F.struct(F.coalesce(x["role"], F.lit("")).alias("role"), F.coalesce(x["text"], F.lit("")).alias("text")))
    return turned.select("conv_id", filled.alias("turns"))


def format_turns(turned: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id``, the training text ``formatted`` and its ``loss_spans``.

    A span is the start (from 0) and length in code points of a text that the
    model learns to write, which are those of ``learned_role``.
    """
    written = F.transform(
        "turns",
        lambda x: F.struct(F.concat(F.lit(TURN), escaped(x["role"]), F.lit(TEXT)).alias("head"), escaped(x["text"]).alias("text"), (x["role"] == learned_role).alias("learned")),
    )
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.expr("array()").cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def add(done: Column, x: Column) -> Column:
        begins, length = done["at"] + F.length(x["head"]), F.length(x["text"]).cast("bigint")
        span = F.array(F.struct(begins.alias("start"), length.alias("length")))
        return F.struct((begins + length + len(END)).alias("at"), F.when(x["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return turned.select("conv_id", written.alias("written")).select(
        "conv_id",
        F.array_join(F.transform("written", lambda x: F.concat(x["head"], x["text"], F.lit(END))), "").alias("formatted"),
        F.aggregate("written", start, add)["spans"].alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns that a training text was written from."""
    parts = F.split(formatted, END)
    fields = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda x: F.split(F.substring(x, len(TURN) + 1, 1 << 30), r"<\|text\|>"))
    return F.transform(fields, lambda x: F.struct(unescaped(x[0]).alias("role"), unescaped(x[1]).alias("text")))


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order with nothing between."""
    return F.array_join(F.transform(spans, lambda x: unescaped(F.substr(formatted, (x["start"] + 1).cast("int"), x["length"].cast("int")))), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formats each conversation and reads it back: counts and digests of its turns and of the text to learn."""
    formatted = format_turns(canonical_turns(rows))
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    told = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
