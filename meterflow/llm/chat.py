"""Format conversations as marked text segments with loss flags.

A declarative template says how each role's turn is marked, which turns are
trained on and which role may follow which. A finite-state machine over the
roles checks the order while turns stream by. Texts may hold anything: control
strings in them are escaped, so the formatted text reads back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "start", "end"


@dataclass(frozen=True)
class Marks:
    """What stands before and after a turn's text, and whether the text is trained on."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """``other`` marks roles without marks of their own; the role's name stands after its first mark.

    ``order`` lists the roles that may follow each role, with ``start`` before
    the first turn and ``end`` after the last.
    """

    roles: dict[str, Marks]
    other: tuple[str, str, str]
    order: dict[str, frozenset[str]]
    begin: str = "<s>"
    end: str = "<|end|>"
    pattern: re.Pattern = field(init=False, repr=False)

    def __post_init__(self) -> None:
        marks = [self.begin, self.end, *self.other, *(m for r in self.roles.values() for m in (r.before, r.after))]
        control = "|".join(re.escape(m.strip()) for m in sorted(set(marks), key=len, reverse=True) if m.strip())
        object.__setattr__(self, "pattern", re.compile(rf"\\|(?=(?:{control})).", re.DOTALL))

    def escape(self, text: str) -> str:
        """A backslash after the first character of each control string, and each backslash doubled."""
        return self.pattern.sub(lambda m: m[0] + "\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(.)\\", r"\1", text, flags=re.DOTALL)

    def turn(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The segments of one turn, each with its loss flag."""
        marks = self.roles.get(role)
        if marks is None:
            opening, named, closing = self.other
            marks = Marks(opening + self.escape(role) + named, closing)
        return [(marks.before, False), (self.escape(text), marks.loss), (marks.after, False)]

    def allows(self, before: str, role: str) -> bool:
        return role in self.order.get(before, frozenset())

    def read(self, text: str) -> tuple[list[tuple[str, str]], str]:
        """The whole turns (role, text) at the start of formatted text, and what is left after them.

        What is left is the beginning of a turn that has not ended, or empty.
        """
        text, turns = text.removeprefix(self.begin), []
        opening, named, closing = self.other
        by_length = sorted(self.roles.items(), key=lambda r: -len(r[1].before))
        while text and text != self.end:
            if text.startswith(opening):
                role, _, body = text[len(opening) :].partition(named)
                role, after = self.unescape(role), closing
            else:
                role, marks = next((r, m) for r, m in by_length if text.startswith(m.before))
                body, after = text[len(marks.before) :], marks.after
            inner, closed, rest = body.partition(after)
            if not closed:
                return turns, text
            turns.append((role, self.unescape(inner)))
            text = rest
        return turns, ""


#: System, then user and assistant in turns; only the assistant's texts are trained on.
INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": Marks("<<SYS>>", "<</SYS>>"),
        "user": Marks("[INST]", "[/INST]"),
        "assistant": Marks("", "</s>", loss=True),
    },
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
    order={
        START: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user", END}),
    },
)

_SEGMENTS = "conv_id long, segment long, text string, loss boolean, problem string"


def format_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Text segments of every conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, segment (from 0), text, loss (whether it is trained on)
    and problem (null, or how the turn breaks the template's order). Joined in
    order, a conversation's segments are its formatted text. Conversations
    that break the order are formatted all the same, for the caller to drop.
    Turns go by turn number, nulls first, then role and text; null roles and
    texts count as empty. A conversation streams through one task, whatever
    its length.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, n = None, None, 0

        def close() -> list[tuple]:
            problem = None if template.allows(state, END) else f"ends after {state}"
            return [(conv, n, template.end, False, problem)]

        for batch in batches:
            out = []
            for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if state is None or key != conv:
                    out += close() if state else []
                    conv, state, n = key, START, 1
                    out.append((conv, 0, template.begin, False, None))
                problem = None if template.allows(state, role) else f"{role or 'no role'} after {state}"
                for piece, loss in template.turn(role, text):
                    out.append((conv, n, piece, loss, problem))
                    n += 1
                state = role or "no role"
            yield _batch(out)
        if state:
            yield _batch(close())

    ordered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                           F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(segments, _SEGMENTS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("conv_id", pa.int64()), ("segment", pa.int64()), ("text", pa.string()), ("loss", pa.bool_()), ("problem", pa.string())]
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, kinds, strict=True)], names=[n for n, _ in kinds])
