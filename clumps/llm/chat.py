"""Chat formatting: one training text per conversation, whatever layout the data came in.

A table's layout is recognised by a fingerprint, a hash over the nested field
paths that matter. The fingerprint selects a declarative mapping to canonical
turns (role, text). Turns are written with markers, which are escaped inside
texts, so that the output can be read back exactly. Everything is column expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN, SAYS, END = "<turn>", "<says>", "</turn>"

# Field paths of known layouts, and the SQL that gives their turns.
LAYOUTS = {
    ("messages[].content", "messages[].role"): "transform(messages, m -> named_struct('role', m.role, 'text', m.content))",
    ("conversations[].from", "conversations[].value"): "transform(conversations, m -> named_struct('role', "
    "case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end, 'text', m.value))",
    ("instruction", "output"): "array(named_struct('role', 'user', 'text', instruction), named_struct('role', 'assistant', 'text', output))",
    ("input", "instruction", "output"): "array(named_struct('role', 'user', 'text', "
    "concat_ws('\\n', instruction, nullif(input, ''))), named_struct('role', 'assistant', 'text', output))",
    ("prompt", "response"): "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', response))",
    ("completion", "prompt"): "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', completion))",
}


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of nested field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS.items()}
_KNOWN_PATHS = {path for paths in LAYOUTS for path in paths}


def field_paths(kind: DataType, path: str = "") -> Iterator[str]:
    """Paths of all leaves of a schema; ``[]`` stands for the elements of an array."""
    if isinstance(kind, StructType):
        for field in kind.fields:
            yield from field_paths(field.dataType, f"{path}.{field.name}" if path else field.name)
    elif isinstance(kind, ArrayType):
        yield from field_paths(kind.elementType, f"{path}[]")
    else:
        yield path


def canonical_turns(records: DataFrame, name: str = "turns") -> DataFrame:
    """Records with their turns, an array of (role, text), in the column ``name``.

    Fields that no known layout uses are ignored. A table whose fields fit no
    layout, or several at once, raises ``ValueError`` with its known paths.
    """
    paths = _KNOWN_PATHS.intersection(field_paths(records.schema))
    mapping = MAPPINGS.get(fingerprint(paths))
    if mapping is None:
        raise ValueError(f"no chat layout has exactly the fields {sorted(paths)}")
    return records.withColumn(name, F.expr(mapping))


def gather_messages(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One record per conversation, with its rows as ``messages`` in the order of their turn.

    Equal turns are ordered by role and text; rows without a turn come first;
    repeated rows stay. Rows without a key form one conversation.
    """
    message = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("content"))
    return rows.groupBy(key).agg(F.sort_array(F.collect_list(message)).alias("messages"))


def _escaped(text: Column) -> Column:
    """Double backslashes, then break up every marker with a single one."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, m: F.replace(t, F.lit(m), F.lit(f"<\\{m[1:]}")), (TURN, SAYS, END), text)


def unescaped(text: Column) -> Column:
    text = reduce(lambda t, m: F.replace(t, F.lit(f"<\\{m[1:]}"), F.lit(m)), (TURN, SAYS, END), text)
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def format_chats(records: DataFrame) -> DataFrame:
    """Records with ``formatted`` (the training text) and ``loss_spans`` in place of their turns.

    ``loss_spans`` are the (start, end) of the assistant's texts in ``formatted``,
    in code points, end exclusive: the only parts that a model is trained to write.
    Null roles and texts are empty; a record without turns gives an empty text.
    """
    written = F.transform("turns", lambda t: F.struct(_escaped(t["role"]).alias("role"), _escaped(t["text"]).alias("text")))
    turns = canonical_turns(records).withColumn("turns", F.coalesce(written, F.array().cast("array<struct<role:string,text:string>>")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["role"]) + len(TURN + SAYS)
        end = begin + F.length(turn["text"])
        span = F.struct(begin.alias("start"), end.alias("end"))
        spans = F.when(turn["role"] == "assistant", F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + len(END + "\n")).alias("at"), spans.alias("spans"))

    line = lambda t: F.concat(F.lit(TURN), t["role"], F.lit(SAYS), t["text"], F.lit(END + "\n"))
    return turns.select(
        *(c for c in records.columns if c not in ("formatted", "loss_spans")),
        F.array_join(F.transform("turns", line), "").alias("formatted"),
        F.aggregate("turns", start, step, lambda state: state["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    lines = F.split(formatted, f"{END}\n", -1)
    says = lambda line: F.split(F.substring(line, len(TURN) + 1, F.length(line)), SAYS, -1)
    turn = lambda line: F.struct(unescaped(F.get(says(line), F.lit(0))).alias("role"), unescaped(F.get(says(line), F.lit(1))).alias("text"))
    return F.transform(F.slice(lines, 1, F.size(lines) - 1), turn)
