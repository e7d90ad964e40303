"""Byte-level BPE of whole texts through a cache of their words.

A byte-level BPE tokenizer cuts a text into pre-tokens by a fixed pattern and
encodes each on its own, so the ids of a text are the joined ids of its
pre-tokens.  A space that follows text always begins a new pre-token, so texts
are cut at spaces, and a worker encodes each spaced word once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from tokenizers import Tokenizer, pre_tokenizers

#: How a ByteLevel step cuts texts, written for texts without ``OTHER`` characters.
PRE_TOKENS = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Characters whose class is the same in every Unicode version and library.  Texts with others
#: go to the tokenizer whole.
OTHER = re.compile(r"[^\t\n\r\x20-\x7e\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-ȟΑ-ΡΣ-ώА-я‐-‧€ぁ-ゔ一-龥가-힣]")
#: White space that is one pre-token although a space stands inside or at its end.
JOINED_SPACE = re.compile(r"\s (?!\S)")
#: Words longer than this are encoded each time instead of being kept.
LONGEST_KEPT = 64


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


BYTE_LETTERS = _byte_letters()


def _letters(piece: str) -> str:
    return piece.encode().decode("latin-1").translate(BYTE_LETTERS)


class PieceCache(dict):
    """Maps a word, as it stands after a space, to ``value(ids)``; misses are encoded and kept.

    ``frequent`` entries always stay.  When ``limit`` others are held, those are
    dropped and gathering starts again, which bounds the memory.
    """

    def __init__(self, tokenizer: Tokenizer, value: Callable[[list[int]], object],
                 frequent: Mapping[str, object] | None = None, limit: int = 400_000):
        if not isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel) or tokenizer.normalizer:
            raise ValueError("only byte-level tokenizers without a normalizer encode word by word")
        super().__init__(frequent or {})
        self.tokenizer, self.model, self.value = tokenizer, tokenizer.model, value
        self.frequent, self.limit = frequent or {}, limit + len(frequent or {})
        self.added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str):
        if word.isalpha():
            letters = BYTE_LETTERS[32] + word if word.isascii() else _letters(" " + word)
            value = self.value([token.id for token in self.model.tokenize(letters)])
        else:
            value = self.value(self.ids(" " + word))
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
                self.update(self.frequent)
            self[word] = value
        return value

    def ids(self, text: str) -> list[int]:
        """Ids of a text without added tokens, pre-token by pre-token."""
        return [token.id for piece in PRE_TOKENS.findall(text) for token in self.model.tokenize(_letters(piece))]

    def parts(self, text: str) -> list:
        """Values whose sum (or concatenation) is that of the whole text."""
        if OTHER.search(text) or any(token in text for token in self.added):
            return [self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)]
        if JOINED_SPACE.search(text):
            return [self.value(self.ids(text))]
        first, *words = text.split(" ")
        return [self.value(self.ids(first)), *map(self.__getitem__, words)]


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a .json file, without truncation or padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
