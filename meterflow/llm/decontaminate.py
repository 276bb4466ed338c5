"""Find and remove benchmark passages in training documents.

The words of all benchmark items form one suffix automaton, through which
every document is streamed. Wherever the longest match reaches ``window``
words, those words are a contaminated span. An item of fewer words counts only
as a whole.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import written
from meterflow.llm.suffix_automaton import SuffixAutomaton

WINDOW = 10
#: Share of a document's words above which nothing of it is kept.
MAX_COVERAGE = 0.5
#: Benchmark bytes in one automaton; a larger benchmark takes several, with a pass for each.
MAX_AUTOMATON_BYTES = 1 << 20

#: Signs and controls become blanks, A-Z lower case; digits, a-z and all beyond ASCII are words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SIGNS = re.compile(r"[!-/:-@\[-`{-~]*")
_FOUND = "struct<n_words: long, spans: array<struct<first: long, last: long>>, items: array<long>>"
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("items", pa.list_(pa.int64()))])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class PassageMatcher:
    """The automaton of some items with what each state needs to name them."""

    def __init__(self, items: list[tuple[int | None, str]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.automaton = SuffixAutomaton()
        coded = []
        for item_id, text in items:
            tokens = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]
            if tokens:
                coded.append((item_id, tokens))
                self.automaton.add(tokens)
        #: Items with an occurring window, by the window's state.
        self.items: dict[int, set[int | None]] = {}
        #: Whole items that are shorter than a window: word count by state.
        self.short: dict[int, int] = {}
        for item_id, tokens in coded:
            size = min(window, len(tokens))
            for state, length in self.automaton.matches(tokens):
                if length >= size:
                    at = self.automaton.shortened(state, size)
                    if size == window:
                        self.items.setdefault(at, set()).add(item_id)
            if size < window:
                at = self.automaton.shortened(state, size)
                self.items.setdefault(at, set()).add(item_id)
                self.short[at] = size
        self.least = min([window, *self.short.values()])

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[int | None]]:
        """Word count, merged spans of hit words (first, last) and ids of the items found."""
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, itertools.repeat(-1)), np.int64, len(words))
        unknown = np.concatenate([[-1], np.flatnonzero(ids < 0), [len(ids)]])
        spans: list[tuple[int, int]] = []
        items: set[int | None] = set()
        for k in np.flatnonzero(np.diff(unknown) > self.least):
            start, end = int(unknown[k]) + 1, int(unknown[k + 1])
            for i, (state, size) in enumerate(self.automaton.matches(ids[start:end].tolist()), start):
                for at, width in self._windows(state, size):
                    items |= self.items[at]
                    first = i - width + 1
                    while spans and first <= spans[-1][1] + 1:
                        first = min(first, spans.pop()[0])
                    spans.append((first, i))
        return len(words), spans, items

    def _windows(self, state: int, size: int) -> Iterator[tuple[int, int]]:
        if size >= self.window:
            state = self.automaton.shortened(state, self.window)
            yield state, self.window
        if self.short:
            while state > 0:
                if self.short.get(state, size + 1) <= size:
                    yield state, self.short[state]
                state = self.automaton.link[state]


#: The column that holds findings while texts are cut, apart from the caller's own.
_PASSAGES = "__passages"


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _matchers(benchmark: DataFrame, window: int, max_bytes: int) -> Iterator[PassageMatcher]:
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // max_bytes
    for part in range(parts):
        share = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        yield PassageMatcher([(r.item_id, r.text) for r in share.collect()], window)


def _search(matcher: PassageMatcher, text: Column, before: Column | None) -> Column:
    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array, *found_before: pa.Array) -> pa.Array:
        out = []
        for i, text in enumerate(texts):
            n, spans, items = matcher.find(text.as_py())
            if found_before:
                old = found_before[0][i].as_py()
                spans = _merged(spans + [(s["first"], s["last"]) for s in old["spans"]])
                items |= set(old["items"])
            out.append({"n_words": n, "spans": [{"first": a, "last": b} for a, b in spans], "items": list(items)})
        return pa.array(out, _FOUND_ARROW)

    return search(text) if before is None else search(text, before)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_bytes: int = MAX_AUTOMATON_BYTES, result: str = "found") -> DataFrame:
    """``docs`` with a column ``found``, or named by ``result``: n_words, spans of hit words (first, last) and ids of the items found.

    ``benchmark`` has item_id and text. It is split over as many automata as
    keep each under ``max_bytes`` of text; each passes over the documents
    once and adds to what the others found. Null and empty texts have no
    words. Repeated items and repeated item ids count once by id.
    """
    found = docs
    for i, matcher in enumerate(_matchers(benchmark, window, max_bytes)):
        if i:
            found = written(found, "passages")
        found = found.withColumn(result, _search(matcher, F.col("text").cast("string"), F.col(result) if i else None))
    return found


def hit_words(found: Column) -> Column:
    """How many words of a document lie in contaminated spans."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without their benchmark passages.

    Contaminated spans are cut out of the texts. A document of which they
    cover more than ``max_coverage`` of the words is dropped whole. Clean
    documents, null and empty texts stay exactly as they are.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([without_spans(t.as_py(), s.as_py()) for t, s in zip(texts, spans, strict=True)], pa.string())

    found = find_passages(docs, benchmark, window, result=_PASSAGES)
    passages = F.col(_PASSAGES)
    kept = found.where(hit_words(passages) <= passages["n_words"] * F.lit(max_coverage))
    return kept.withColumn("text", cut(F.col("text").cast("string"), passages["spans"])).select(*docs.columns)


def without_spans(text: str | None, spans: list[dict]) -> str | None:
    """``text`` without ``spans``, from first to last word with the signs that follow; a blank marks each cut."""
    if not spans:
        return text
    places = [m.span() for m in _WORD.finditer(text)]
    parts, at = [], 0
    for span in spans:
        parts.append(text[at : places[span["first"]][0]].rstrip())
        at = _SIGNS.match(text, places[span["last"]][1]).end()
    return " ".join([*parts, text[at:].lstrip()]).strip()
