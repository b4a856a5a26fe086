"""Chat formatting: conversations as text with a loss mask, by a declarative template.

A finite-state machine over roles checks the order of turns. The template puts
marks around every turn and says which roles' texts count for the loss. Marks
that occur inside a text are escaped, so that formatted text reads back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ESCAPE = "~"


@dataclass(frozen=True)
class Template:
    """Marks around each role's text, the roles whose text is learned, and the allowed order of roles.

    ``other`` are the marks around any other role: before its name, between
    name and text, and after the text. ``moves`` names for each state (the role
    before, ``""`` at the start) the roles that may follow; a conversation ends
    well after a role in ``ends``.
    """

    marks: dict[str, tuple[str, str]]
    other: tuple[str, str, str]
    learned: frozenset[str]
    moves: dict[str, frozenset[str]]
    ends: frozenset[str]
    _inner: re.Pattern = field(init=False, repr=False)
    _escaped: re.Pattern = field(init=False, repr=False)
    _turn: re.Pattern = field(init=False, repr=False)

    def __post_init__(self):
        marks = sorted({m for pair in self.marks.values() for m in pair} | set(self.other), key=len, reverse=True)
        heads = {m[0] for m in marks}
        if any(len(m) < 2 or _ESCAPE in m or heads & set(m[1:]) for m in marks):
            raise ValueError("a mark needs two characters, and its first must occur in no mark but at the start")
        any_of = lambda pattern: re.compile("|".join(pattern.format(re.escape(m[0]), re.escape(m[1:])) for m in marks))
        object.__setattr__(self, "_inner", any_of(r"{}(?=" + _ESCAPE + "*{})"))
        object.__setattr__(self, "_escaped", any_of(r"{}" + _ESCAPE + "(?=" + _ESCAPE + "*{})"))
        object.__setattr__(self, "_turn", re.compile("|".join(re.escape(m) for m in marks)))

    def escape(self, text: str) -> str:
        """Put one more escape after the first character of every mark, escaped or not."""
        return self._inner.sub(lambda m: m[0] + _ESCAPE, text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda m: m[0][0], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's pieces of formatted text, each with its loss flag."""
        if role in self.marks:
            before, after = self.marks[role]
        else:
            before, after = self.other[0] + self.escape(role) + self.other[1], self.other[2]
        return [(before, False), (self.escape(text), role in self.learned), (after, False)]

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """(role, text) of one formatted turn."""
        marks = list(self._turn.finditer(formatted))
        if len(marks) == 3:
            name, text = (formatted[a.end():b.start()] for a, b in zip(marks, marks[1:]))
            return self.unescape(name), self.unescape(text)
        role = next(r for r, pair in self.marks.items() if pair == (marks[0][0], marks[1][0]))
        return role, self.unescape(formatted[marks[0].end():marks[1].start()])


INSTRUCTION = Template(
    marks={"system": ("<SYS>", "</SYS>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    other=("<ROLE>", "<TEXT>", "</ROLE>"),
    learned=frozenset({"assistant"}),
    moves={"": frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}),
           "assistant": frozenset({"user"})},
    ends=frozenset({"assistant"}),
)

FORMATTED = "conv_id long, position long, expected boolean, closes boolean, segments array<struct<text: string, loss: boolean>>"


def format_conversations(rows: DataFrame, template: Template = INSTRUCTION) -> DataFrame:
    """One formatted turn per row of ``rows`` (conv_id, turn, role, text), as segments with loss flags.

    Turns follow ``turn``, ties ``role`` and then ``text``; ``position`` counts
    them from 0. ``expected`` says whether the role may follow the one before,
    ``closes`` whether a conversation may end after it. Unexpected turns are
    formatted like any other. NULL texts and roles are empty, and rows without a
    conversation form one of their own. Turns stream through the task in order,
    so a conversation may be longer than memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, position = object(), "", 0
        for batch in batches:
            out = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != conversation:
                    conversation, state, position = conv, "", 0
                out.append({
                    "conv_id": conv, "position": position, "expected": role in template.moves.get(state, ()),
                    "closes": role in template.ends,
                    "segments": [{"text": t, "loss": loss} for t, loss in template.segments(role, text)]})
                state, position = role, position + 1
            yield pa.RecordBatch.from_pylist(out, schema=_SCHEMA)

    empty = F.lit("")
    return (
        rows.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, FORMATTED))


_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("position", pa.int64()), ("expected", pa.bool_()), ("closes", pa.bool_()),
    ("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])))])


def digest_conversations(formatted: DataFrame, template: Template = INSTRUCTION) -> DataFrame:
    """What formatted turns read back as, per conversation: digests of all turns and of the text under the loss mask.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` the unescaped learned texts end to end.
    ``valid`` says whether the order of roles is one that the template allows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict | None = None

        def result(x: dict) -> dict:
            return x | {"turns_sha256": x["turns_sha256"].hexdigest(), "loss_sha256": x["loss_sha256"].hexdigest(),
                        "valid": x["valid"] and x["closes"]}

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if own is None or own["conv_id"] != row["conv_id"]:
                    done += [result(own)] if own else []
                    own = {"conv_id": row["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                           "loss_sha256": hashlib.sha256(), "formatted_chars": 0, "valid": True}
                whole = "".join(s["text"] for s in row["segments"])
                role, text = template.read_turn(whole)
                learned = "".join(template.unescape(s["text"]) for s in row["segments"] if s["loss"])
                own["n_turns"] += 1
                own["turns_sha256"].update(f"{role}\n{text}\n".encode())
                own["loss_chars"] += len(learned)
                own["loss_sha256"].update(learned.encode())
                own["formatted_chars"] += len(whole)
                own["valid"] &= row["expected"]
                own["closes"] = row["closes"]
            yield pa.RecordBatch.from_pylist(done, schema=_DIGESTS)
        if own:
            yield pa.RecordBatch.from_pylist([result(own)], schema=_DIGESTS)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean")


_DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("valid", pa.bool_())])
