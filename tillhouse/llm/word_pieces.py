"""Sub-word tokenizers applied word by word, each distinct word encoded once and remembered."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Distinct words a task remembers at once.
MEMORY = 1 << 19


class WordPieces(dict):
    """Maps a word to its token ids, as 32-bit integers, under a byte-level ``tokenizers`` file.

    ``pattern`` finds the words that the file's pre-tokenizer would find.  ``foreign``
    finds text beyond ASCII whose normal form only the library knows; that text, and text
    holding the strings of added tokens, has to go through :meth:`whole`.
    """

    def __init__(self, path: str, pattern: str, lower: bool = False, foreign: str | None = None) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.library = Tokenizer.from_file(path)
        self.model = self.library.model
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.pattern = regex.compile(pattern)
        self.lower = lower
        self.added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.foreign = re.compile(foreign) if foreign else None

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        self[word] = ids = array("I", [t.id for t in self.tokens(word)]).tobytes()
        return ids

    def tokens(self, word: str) -> list:
        """The tokens of one word, not remembered."""
        [(letters, _)] = self.as_bytes(word)
        return self.model.tokenize(letters)

    def words(self, text: str) -> list[str] | None:
        """The words of a text, or None if it has to be encoded whole."""
        if any(token in text for token in self.added):
            return None
        if self.foreign and not text.isascii() and self.foreign.search(text):
            return None
        return self.pattern.findall(text.lower() if self.lower else text)

    def whole(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()


@cache
def shared_word_pieces(path: str, pattern: str, lower: bool = False, foreign: str | None = None) -> WordPieces:
    """One :class:`WordPieces` for all tasks of a Python worker."""
    return WordPieces(path, pattern, lower, foreign)
