"""Brings chat records of different layouts into one training format, and reads it back.

A record's layout is recognised by its fingerprint, the hash of its nested field
paths. The fingerprint selects a declarative mapping to canonical (role, text)
turns. Turns are written between markers; marker strings inside texts are escaped,
so that the output can be read back without loss.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Layout:
    """How one record layout maps to turns.

    ``turns``: path of the list of turns, or empty if the record itself is one turn
    (``role`` and ``text`` name its fields). ``fields``: instead, pairs of role and
    field path, each field being one turn; fields with the same role in a row are
    joined by an empty line, and empty ones are left out. ``copies``: paths of fields
    that only repeat what the turns say. ``system``: path of a field beside the list that
    opens the conversation as a system turn.
    """
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)
    copies: tuple[str, ...] = ()
    system: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        if self.fields:
            return [*(path for _, path in self.fields), *self.copies]
        return [*(f"{self.turns}[].{x}" if self.turns else x for x in (self.role, self.text)), *self.copies, *self.system]


LAYOUTS = (
    Layout(role="role", text="text"),
    Layout(turns="messages", role="role", text="content"),
    Layout(turns="messages", role="role", text="content", copies=("prompt",)),
    Layout(turns="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output")), copies=("text",)),
    Layout(fields=(("user", "instruction"), ("user", "input"), ("assistant", "output")), copies=("text",)),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "data.question"), ("assistant", "data.answer"))),
    Layout(fields=(("user", "question"), ("assistant", "answer"))),
    Layout(fields=(("system", "system"), ("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(turns="messages", role="role", text="content", system=("system",)),
    Layout(turns="messages", role="role", text="content[].text", copies=("messages[].content[].type",)),
    Layout(fields=(("user", "prompt[].content"), ("assistant", "completion[].content")), copies=("prompt[].role", "completion[].role")),
)


def fingerprint(paths: list[str]) -> str:
    """Hash of a set of nested field paths."""
    return hashlib.sha1("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all leaves of a parsed record; ``[]`` stands for any position in a list."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def _at(record: object, path: str) -> object:
    """The value at a path, up to the first list on it; None where the record lacks a part of it."""
    for name in path.split("[]")[0].split("."):
        record = record.get(name) if isinstance(record, dict) else None
    return record


def _text(value: object) -> str | None:
    """A field as text. Of a list of parts or turns, the texts of its members are joined by line breaks."""
    if isinstance(value, list) and value and all(isinstance(x, dict) and isinstance(x.get("text", x.get("content")), str) for x in value):
        return "\n".join(x.get("text", x.get("content")) for x in value)
    return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def to_turns(record: str | None, layouts: dict[str, Layout | None], known: set[str]) -> list[tuple] | None:
    """(role, text) turns of one JSON record, or None if it is no record of a known layout."""
    try:
        parsed = json.loads(record or "")
    except ValueError:
        return None
    paths = {path for path in field_paths(parsed) if path in known}
    key = fingerprint(list(paths))
    if key not in layouts:  # a record with further fields has the layout that explains most of them
        layouts[key] = max((x for x in layouts.values() if x and paths.issuperset(x.paths())), key=lambda x: len(x.paths()), default=None)
    layout = layouts[key]
    if layout is None:
        return None
    if not layout.fields:
        said = _at(parsed, layout.turns) if layout.turns else [parsed]
        lead = [("system", text) for path in layout.system if (text := _text(_at(parsed, path)))]
        roles = [_text(_at(turn, layout.role)) for turn in said]
        return lead + [(layout.roles.get(role, role), _text(_at(turn, layout.text))) for role, turn in zip(roles, said)]
    turns: list[tuple] = []
    for role, path in layout.fields:
        if text := _text(_at(parsed, path)):
            if turns and turns[-1][0] == role:
                text = f"{turns.pop()[1]}\n\n{text}"
            turns.append((role, text))
    return turns


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``turns``, the (role, text) turns of the JSON text in column ``record``.

    Further fields are ignored, and a turn that lacks its role or text gets null there.
    ``turns`` is null for null or broken JSON and for unknown layouts.
    """
    by_print = {fingerprint(layout.paths()): layout for layout in layouts}
    known = {path for layout in layouts for path in layout.paths()}

    @F.pandas_udf("array<struct<role:string,text:string>>")
    def convert(values: pd.Series) -> pd.Series:
        found = (to_turns(value, by_print, known) for value in values)
        return pd.Series([None if t is None else [{"role": r, "text": x} for r, x in t] for t in found], dtype=object)

    return records.withColumn("turns", convert(F.col(record)))


START, END = "<|im_start|>", "<|im_end|>"
# Strings that common chat formats treat as control; escaped wherever a text holds them.
CONTROL = (START, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>", "<|startoftext|>")


def _escaped(column: str) -> Column:
    """Double every backslash, and put one behind the first character of each control string."""
    starts = "|".join(re.escape(c) for c in CONTROL)
    doubled = F.replace(F.coalesce(F.col(column), F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, rf"(?s)(?={starts})(.)", r"$1\\")


# The role ends at the first line break without a backslash before it.
_HEAD_AND_TEXT = re.compile(r"(?s)((?:\\.|[^\\\n])*)\n(.*)")


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(\\?)", r"\1", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Add ``formatted``, ``loss_start`` and ``loss_end`` to rows of ``role`` and ``text``.

    The formatted turns of a conversation, one after another, are its training text.
    The loss covers the characters from ``loss_start`` to before ``loss_end`` of a
    turn: the text of an assistant's, nothing of any other. Null role or text is empty.
    """
    head = F.concat(F.lit(START), F.replace(_escaped("role"), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    length = F.when(F.col("role") == "assistant", F.char_length("_body")).otherwise(0)
    return turns.withColumns({"_head": head, "_body": _escaped("text")}).withColumns({
        "formatted": F.concat("_head", "_body", F.lit(END + "\n")),
        "loss_start": F.char_length("_head"), "loss_end": F.char_length("_head") + length}).drop("_head", "_body")


def read_back(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns of formatted text."""
    at = 0
    while (at := formatted.find(START, at)) >= 0:
        end = formatted.index(END, at)
        role, text = _HEAD_AND_TEXT.fullmatch(formatted, at + len(START), end).groups()
        yield unescape(role), unescape(text)
        at = end


DIGEST = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(formatted: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Read formatted turns back and summarise each conversation: counts and hashes of its turns and loss text.

    Rows of a conversation are sorted and streamed through one task, which keeps
    running hashes only, so a conversation may be of any length. Rows without a key
    are one conversation.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, started, done = None, False, []
        n_turns, all_turns, loss_chars, loss, chars = 0, hashlib.sha256(), 0, hashlib.sha256(), 0
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in (key, "formatted", "loss_start", "loss_end")]
            for name, text, start, end in zip(*columns):
                if started and name != current:
                    done.append((current, n_turns, all_turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    n_turns, all_turns, loss_chars, loss, chars = 0, hashlib.sha256(), 0, hashlib.sha256(), 0
                current, started = name, True
                for role, said in read_back(text):
                    n_turns += 1
                    all_turns.update(f"{role}\n{said}\n".encode())
                learned = unescape(text[start:end])
                loss_chars += len(learned)
                loss.update(learned.encode())
                chars += len(text)
            if done:
                yield as_batch(done)
                done = []
        if started:
            yield as_batch([(current, n_turns, all_turns.hexdigest(), loss_chars, loss.hexdigest(), chars)])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = to_arrow_schema(StructType([formatted.schema[key]])
                             .add("n_turns", "long").add("turns_sha256", "string").add("loss_chars", "long")
                             .add("loss_sha256", "string").add("formatted_chars", "long"))
    kind = formatted.schema[key].dataType.simpleString()
    return formatted.select(key, *order, "formatted", "loss_start", "loss_end").repartition(key) \
        .sortWithinPartitions(key, *order).mapInArrow(digest, f"{key} {kind}, {DIGEST}")
