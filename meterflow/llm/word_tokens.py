"""Encode whole texts with a ``tokenizers`` file, remembering words already seen.

A pre-tokenizer that drops white space never joins characters across it, so
the ids of a text are the ids of its blank-separated words one after the
other. Most words of a corpus repeat, and remembering their ids is several
times faster than encoding each text from scratch.
"""

from __future__ import annotations

import re
import string
from array import array

from tokenizers import Tokenizer

#: Words that a task remembers, in each of two generations.
REMEMBERED_WORDS = 400_000

_LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿß"
_CAPITALS = _LETTERS.replace("ß", "").upper()


class WordIds(dict):
    """``ids[word]`` is the word's token ids as little-endian bytes.

    The memory is bounded: when ``REMEMBERED_WORDS`` are held they become the
    older generation, and the generation before that is forgotten.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = tokenizer
        self.typecode = "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.marked = tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())
        self.letters = self._plain_letters()
        self.plain = re.compile(f"[{_LETTERS}]+" if self.letters else "(?!)").fullmatch
        folds = self._split(_CAPITALS) == self._split(_CAPITALS.lower())
        self.capitalised = re.compile(f"[{_LETTERS}{_CAPITALS}]+" if folds else "(?!)").fullmatch
        #: Signs that start a piece of their own after a letter.
        self.signs = "".join(c for c in string.punctuation if self._split("a" + c) == self._split("a") + self._split(c))

    def _split(self, text: str) -> list[str]:
        t = self.tokenizer
        text = t.normalizer.normalize_str(text) if t.normalizer else text
        return [piece for piece, _ in t.pre_tokenizer.pre_tokenize_str(text)]

    def _plain_letters(self) -> dict[int, str]:
        """What each letter becomes before the model sees it, if letters stay together."""
        pieces = [self._split(c) for c in _LETTERS]
        if self._split(_LETTERS) != ["".join(p[0] for p in pieces if p)]:
            return {}
        return {ord(c): p[0] for c, p in zip(_LETTERS, pieces, strict=True)}

    def _encode(self, word: str) -> bytes:
        if self.plain(word):
            piece = word if word.isascii() else word.translate(self.letters)
            return array(self.typecode, [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()
        start = word.rstrip(self.signs)
        if start != word and start[-1:].isalpha():
            return self[start] + self[word[len(start) :]]
        if self.capitalised(word):
            return self[word.lower()]
        return array(self.typecode, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """All ids of ``text``, without the tokenizer's own start and end marks."""
        if any(mark in text for mark in self.marked):
            return array(self.typecode, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def word_ids(path: str) -> WordIds:
    """A new word memory for the tokenizer file at ``path``, to be dropped when its task ends."""
    return WordIds(Tokenizer.from_file(path))
