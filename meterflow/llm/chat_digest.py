"""Read formatted conversations back and digest what they hold, to check an export."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate


def digest_conversations(segments: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """One row for each conversation of formatted ``segments``, from their text and loss flags alone.

    n_turns and turns_sha256 (of role, newline, text, newline for each turn)
    are parsed from the joined text; loss_chars and loss_sha256 cover the
    unescaped text under the loss flags; formatted_chars is the length of the
    formatted text; problem is the first break of the turn order, or null.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, out = None, []
        for batch in batches:
            for key, text, loss, problem in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss", "problem")), strict=True):
                if now is None or key != now.key:
                    out += [now.row()] if now else []
                    now = _Digest(key, template)
                now.add(text, loss, problem)
            yield _rows(out)
            out = []
        if now:
            yield _rows([now.row()])

    return (
        segments.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, problem string")
    )


class _Digest:
    """Running digests of one conversation; holds no more text than one turn."""

    def __init__(self, key: int | None, template: ChatTemplate):
        self.key, self.template = key, template
        self.n_turns = self.loss_chars = self.chars = 0
        self.turns, self.loss, self.problem = hashlib.sha256(), hashlib.sha256(), None
        self.unread = ""

    def add(self, text: str, loss: bool, problem: str | None) -> None:
        self.problem = self.problem or problem
        self.chars += len(text)
        if loss:
            plain = self.template.unescape(text)
            self.loss_chars += len(plain)
            self.loss.update(plain.encode())
        turns, self.unread = self.template.read(self.unread + text)
        for role, body in turns:
            self.turns.update(f"{role}\n{body}\n".encode())
        self.n_turns += len(turns)

    def row(self) -> tuple:
        return (self.key, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.problem)


_COLUMNS = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("problem", pa.string())]


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(_COLUMNS)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, _COLUMNS, strict=True)], names=[n for n, _ in _COLUMNS])
