"""Token ids of whole texts, with each distinct word encoded once per worker.

A byte-pair tokenizer never merges across the places where its pattern splits a text, so the ids of
a text are those of its parts in a row. Words repeat far more often than texts do; a worker keeps
the ids of the words it has met, up to a fixed number and length, and the tokenizer sees only new ones. Texts
in which a special token may stand are encoded whole, as such tokens are found before words are.
"""

from __future__ import annotations

import os
from array import array

import numpy as np

# Words whose ids one Python worker keeps, and the characters in each: about 150 bytes, 400 at most.
MAX_WORDS, MAX_LENGTH = 1_500_000, 32

# Marks that are tokens of their own after a letter.
MARKS = ".,;:!?"

# Byte-level vocabularies write a byte as the letter with its number, or, if that can't be seen, as one from 256 on.
UNSEEN = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + number for number, byte in enumerate(UNSEEN)}

_encoders: dict[tuple[str, bool], "TextEncoder"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _WordIds(dict):
    """Ids of a word as little-endian bytes; an unknown word is encoded when first asked for.

    A word with a mark at its end is put together from both; so is one with a line break inside from the
    words around it, whose second is looked up in ``first``, and, where case does not matter, a capitalised
    word from its lower-case form. ``merge``, if given, encodes a word of Latin letters faster.
    """

    def __init__(self, encode, before: str = "", merge=None, first: "_WordIds | None" = None):
        super().__init__()
        self.encode, self.before, self.merge, self.first = encode, before, merge, self if first is None else first
        self.marks = {mark: encode(mark) for mark in MARKS}
        self.line_break = encode("\n")
        self.any_case = encode("Aa") == encode("aa")

    def __missing__(self, word: str) -> bytes:
        if self.before and (not word or word[0].isspace()):
            raise _SplitInsideWhiteSpace
        if "\n" in word:
            head, _, tail = word.partition("\n")
            if head and tail and not head[-1].isspace() and not tail[0].isspace():
                return self[head] + self.line_break + self.first[tail]
        if word[-1:] in self.marks and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self.marks[word[-1]]
        elif self.any_case and word.isascii() and word != word.lower():
            ids = self[word.lower()]
        elif self.merge and word.isalpha() and max(word) < "\u0250" and (not self.any_case or word == word.lower()):
            ids = self.merge(word)
        else:
            ids = self.encode(self.before + word)
        if len(word) <= MAX_LENGTH:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[word] = ids
        return ids


class _SplitInsideWhiteSpace(Exception):
    pass


class TextEncoder:
    """Encodes texts with a tokenizer file; special tokens get their ids where a text holds them, none are added.

    ``spaces_kept`` tells whether the tokenizer encodes white space. If so, a text is cut before
    single spaces, and one with longer runs of white space is encoded whole. Otherwise white space
    only separates words, and a text is cut at spaces and line breaks.
    """

    def __init__(self, path: str, spaces_kept: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = {token.content[:2] for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self.spaces_kept = spaces_kept
        self.first = _WordIds(self._encode, merge=self._merge(""))
        self.later = _WordIds(self._encode, " ", self._merge(" "), self.first) if spaces_kept else self.first

    def _merge(self, before: str):
        """The model's own merging of one word, without the steps around it, if it gives the same ids."""
        code, model = self.dtype.char, self.tokenizer.model

        def merge(word: str) -> bytes:
            letters = (before + word).encode().decode("latin-1").translate(BYTE_LETTERS)
            return array(code, [token.id for token in model.tokenize(letters)]).tobytes()

        same = all(merge(word) == self._encode(before + word) for word in ("a", "word", "zqxjkv", "\u00e9t\u00e9"))
        return merge if same else None

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def ids(self, text: str | None) -> np.ndarray:
        """Token ids of the text; none for null."""
        if not text:
            return np.empty(0, self.dtype)
        if any(start in text for start in self.special):
            return np.frombuffer(self._encode(text), self.dtype)
        if not self.spaces_kept:
            words = text.replace("\n", " ").split(" ")
            return np.frombuffer(b"".join(map(self.first.__getitem__, words)), self.dtype)
        words = text.split(" ")
        try:
            head = self.first[words[0]]
            return np.frombuffer(head + b"".join(map(self.later.__getitem__, words[1:])), self.dtype)
        except _SplitInsideWhiteSpace:
            return np.frombuffer(self._encode(text), self.dtype)


def encoder(path: str, spaces_kept: bool) -> TextEncoder:
    """This worker's encoder for a tokenizer file, kept between tasks."""
    if (path, spaces_kept) not in _encoders:
        _encoders[path, spaces_kept] = TextEncoder(path, spaces_kept)
    return _encoders[path, spaces_kept]
