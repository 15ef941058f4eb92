"""Tokenizer files of the ``tokenizers`` and ``sentencepiece`` libraries, applied word by word.

Many tokenizers drop white space and never join two words, so the ids of a
text are the ids of its words in order. For these, every distinct word is
encoded once per process, which all its tasks share, and then looked up. Other tokenizers encode
whole texts.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

# Words kept in memory, and their bytes; at either limit, the kept words are dropped and gathered anew.
KEPT_WORDS = 500_000
KEPT_BYTES = 32 * 2**20
_PROBES = ("a b", " The  quick\tfox's 3,5\n", "é ü ñ", "x\n\ny ")
# Words of Western European letters, with at most one full stop or comma.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


class WordTokenizer:
    """Ids of words and texts as the library gives them, without added special tokens.

    ``by_word`` tells whether texts may be cut at ASCII white space.
    """

    def __init__(self, path: str) -> None:
        if path.endswith(".json"):
            self._tokenizer = Tokenizer.from_file(path)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._encode = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        else:
            self._tokenizer = None
            self._encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
        self.by_word = all(self._encode(p) == [i for w in p.split() for i in self._encode(w)] for p in _PROBES)
        self._spelling = None
        if self.by_word and self._tokenizer and self._tokenizer.pre_tokenizer:
            self._learn_letters()

    def _learn_letters(self) -> None:
        """Learn how the model spells letters, if the model alone then gives the ids of plain words."""
        letters = [c for c in map(chr, range(256)) if _PLAIN.fullmatch(c) and c == c.lower()]
        self._marks = {"": [], ".": self._encode("."), ",": self._encode(",")}
        self._spelling = {ord(c): "".join(piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(c)) for c in letters}
        words = ["".join(letters[i::7]) for i in range(7)] + ["The", "Straße.", "SEÑOR,", *letters]
        if any(self.encode(w) != self._encode(w) for w in words):
            self._spelling = None

    def encode(self, text: str) -> list[int]:
        """The ids of a text or word."""
        plain = self._spelling and _PLAIN.fullmatch(text)
        if not plain:
            return self._encode(text)
        word, mark = plain.groups()
        return [t.id for t in self._tokenizer.model.tokenize(word.lower().translate(self._spelling))] + self._marks[mark]


class WordIds:
    """Ids of whole texts, gathered from the ids of their distinct words."""

    def __init__(self, tokenizer: WordTokenizer) -> None:
        self._tokenizer = tokenizer
        self._clear()

    def _clear(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._ids = np.empty(1 << 20, np.uint32)
        self._ends = np.zeros(KEPT_WORDS + 1, np.int64)
        self._bytes = 0

    def _add(self, word: bytes) -> int:
        number = len(self._numbers)
        ids = self._tokenizer.encode(word.decode())
        begin = self._ends[number]
        end = begin + len(ids)
        if end > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty(max(end, len(self._ids)), np.uint32)])
        self._ids[begin:end] = ids
        self._ends[number + 1] = end
        self._numbers[word] = number
        self._bytes += len(word)
        return number

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a UTF-8 text."""
        if not self._tokenizer.by_word:
            return np.array(self._tokenizer.encode(text.decode()), np.uint32)
        parts = []
        words = text.split()
        for i in range(0, len(words), KEPT_WORDS // 4):
            some = words[i : i + KEPT_WORDS // 4]
            if len(self._numbers) + len(some) > KEPT_WORDS or self._bytes > KEPT_BYTES:
                self._clear()
            numbers = list(map(self._numbers.get, some))
            if None in numbers:
                for at, number in enumerate(numbers):
                    if number is None:
                        found = self._numbers.get(some[at])
                        numbers[at] = self._add(some[at]) if found is None else found
            numbers = np.array(numbers, np.int64)
            begins = self._ends[numbers]
            lengths = self._ends[numbers + 1] - begins
            ends = np.cumsum(lengths)
            at = np.arange(ends[-1]) + np.repeat(begins - (ends - lengths), lengths)
            parts.append(self._ids[at])
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The ids gathered from a tokenizer file in this process."""
    return WordIds(WordTokenizer(path))
