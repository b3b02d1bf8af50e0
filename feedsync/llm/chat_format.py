"""Chat records of any known layout as canonical turns, and turns as training text with a loss mask.

A table's layout is known by its fingerprint: a hash of its nested field paths.  Each known fingerprint has a declarative
mapping from fields to turns.  Fields that the layout doesn't have are left aside, whatever their names; where the fields
of several layouts are there, the one listed first is taken.

The template puts every turn between control strings.  The same strings inside a text are escaped, so that the formatted
text can be read back exactly, and no user can forge a turn.  A conversation stays one row per turn, since it may be of any length.

Defined results: null texts are empty; a null role is ``user``; turns with the same number are ordered by role and text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from feedsync.session import prepare_session

#: Control strings of the template: what starts a turn of each role, and what ends any turn.
STARTS = {"system": "<<SYS>> ", "user": "[INST] ", "assistant": "[/INST] "}
OTHER_START, OTHER_END = "<<ROLE ", "</ROLE> "
END = "</s>"


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """Nested field paths of a type, such as ``messages[].role``."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    if isinstance(kind, StructType):
        return [p for field in kind for p in field_paths(field.dataType, f"{path}.{field.name}".lstrip("."))]
    return [path]


def fingerprint(paths: list[str]) -> str:
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def _turn(role: str, text: str) -> Column:
    return F.struct(F.lit(role).alias("role"), F.col(text).alias("text"))


def _asked(question: str, answer: str) -> Column:
    return F.array(_turn("user", question), _turn("assistant", answer))


def _instructed() -> Column:
    extra = F.when(F.length("input") > 0, F.concat(F.lit("\n\n"), "input")).otherwise("")
    asked = F.concat(F.coalesce("instruction", F.lit("")), extra)
    return F.array(F.struct(F.lit("user").alias("role"), asked.alias("text")), _turn("assistant", "output"))


def _messages(column: str, role: str, text: str) -> Column:
    return F.transform(column, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))


#: Field paths of each layout, and how they map to turns.
LAYOUTS = [
    (["turn", "role", "text"], lambda: F.array(F.struct("role", "text"))),
    (["messages[].role", "messages[].content"], lambda: _messages("messages", "role", "content")),
    (["conversations[].from", "conversations[].value"], lambda: _messages("conversations", "from", "value")),
    (["prompt", "response"], lambda: _asked("prompt", "response")),
    (["prompt", "completion"], lambda: _asked("prompt", "completion")),
    (["question", "answer"], lambda: _asked("question", "answer")),
    (["instruction", "input", "output"], _instructed),
    (["instruction", "output"], lambda: _asked("instruction", "output")),
]
MAPPINGS = {fingerprint(paths): mapping for paths, mapping in LAYOUTS}
#: Other names of the roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def canonical_turns(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """Turns of records in any known layout: conv_id, turn, role, text.

    A layout that isn't known is an error that names the field paths found.
    """
    paths = field_paths(records.schema)
    prints = (fingerprint([p for p in paths if p in fields]) for fields, _ in LAYOUTS)
    known = next((p for p in prints if p in MAPPINGS), None)
    if known is None:
        raise ValueError(f"no mapping for the fields {paths}")
    mapping, by_turn = MAPPINGS[known], known == fingerprint(["turn", "role", "text"])
    order = F.col("turn") if by_turn else F.lit(0)
    turns = records.select(F.col(key).alias("conv_id"), order.cast("long").alias("record"), F.posexplode(mapping()).alias("at", "said"))
    role = F.coalesce("said.role", F.lit("user"))
    for name, meant in ROLES.items():
        role = F.when(F.col("said.role") == name, meant).otherwise(role)
    place = F.col("record") if by_turn else F.col("at").cast("long")
    return turns.select("conv_id", place.alias("turn"), role.alias("role"), F.coalesce("said.text", F.lit("")).alias("text"))


def escape(text: Column) -> Column:
    """A backslash goes before every character that a control string could start with."""
    return F.regexp_replace(text, r"([<\[\\])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([<\[\\])", "$1")


def format_turns(turns: DataFrame) -> DataFrame:
    """Each turn as it stands in the training text: conv_id, turn, formatted, loss_start, loss_length.

    ``formatted`` texts of a conversation, joined in order, are its training text.  The loss mask covers
    ``loss_length`` characters from ``loss_start`` on: what an assistant says, without control strings.
    """
    start = F.concat(F.lit(OTHER_START), escape(F.col("role")), F.lit(OTHER_END))
    for role, mark in STARTS.items():
        start = F.when(F.col("role") == role, mark).otherwise(start)
    said = escape(F.col("text"))
    learned = F.when(F.col("role") == "assistant", F.char_length(said)).otherwise(0)
    return turns.select(
        "conv_id", "turn", F.concat(start, said, F.lit(END)).alias("formatted"),
        F.char_length(start).alias("loss_start"), learned.alias("loss_length"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """Turns read back from formatted text: conv_id, turn, role, text, learned (the text under the loss mask)."""
    text = F.col("formatted")
    # The role, after a space, ends at the first closing mark with an even number of backslashes before it.
    role = F.regexp_extract(text, r"(?s)^<<ROLE(.*?[^\\](?:\\\\)*+)</ROLE> ", 1)
    start = len(OTHER_START + OTHER_END) - 1 + F.char_length(role)
    role = unescape(F.substring(role, F.lit(2), F.char_length(role)))
    for name, mark in STARTS.items():
        role = F.when(text.startswith(mark), name).otherwise(role)
        start = F.when(text.startswith(mark), len(mark)).otherwise(start)
    said = F.substring(text, start + 1, F.char_length(text) - start - len(END))
    learned = F.substring(text, F.col("loss_start") + 1, F.col("loss_length"))
    return formatted.select(
        "conv_id", "turn", role.alias("role"), unescape(said).alias("text"), unescape(learned).alias("learned"),
        F.char_length(text).alias("n_chars"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from its formatted turns.

    conv_id, n_turns, turns_sha256 (role and text of each turn, a line each), loss_chars, loss_sha256 (all
    text under the loss mask), formatted_chars.  Turns are hashed as they stream by.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, group in groupby(rows, key=lambda row: row["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n = loss_chars = chars = 0
            for row in group:
                turns.update(f"{row['role']}\n{row['text']}\n".encode())
                loss.update(row["learned"].encode())
                n, loss_chars, chars = n + 1, loss_chars + len(row["learned"]), chars + row["n_chars"]
            out = {"conv_id": [conv_id], "n_turns": [n], "turns_sha256": [turns.hexdigest()], "loss_chars": [loss_chars],
                   "loss_sha256": [loss.hexdigest()], "formatted_chars": [chars]}
            yield pa.RecordBatch.from_pydict(out, pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
            ]))

    ordered = read_turns(formatted).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.mapInArrow(digest, schema)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of any known layout and return what is read back from the result."""
    prepare_session(conversations.sparkSession)
    return conversation_digests(format_turns(canonical_turns(conversations)))
