"""Byte-level BPE with a memory for words that come again."""

from __future__ import annotations

import json
import re
from array import array

import tiktoken
from tokenizers import Tokenizer

# Words kept in memory, and the longest of them; about 120 MB for each Python worker.
REMEMBERED = 1 << 19
LONGEST_REMEMBERED = 64
_BARE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Words of these characters are split alike by both libraries, whatever their Unicode version.
_LATIN = re.compile("[!-~À-ɏ]+")
# Whole texts of these characters are, too; very long runs of white space are slow to split.
_COMMON = re.compile("[\\t\\n\\r -~À-ɏ]*")
_LONG_RUN = re.compile(r"\s{1000}")
# How the byte-level pre-tokenizer splits text.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _word_encoder(path: str) -> tiktoken.Encoding | None:
    """A faster encoder with the file's vocabulary, if its ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    vocabulary, symbols = model["vocab"], _byte_symbols()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if any(vocabulary.get("".join(pair)) != 256 + i for i, pair in enumerate(pairs)):
        return None
    ranks = {bytes(symbols[c] for c in t): i for t, i in vocabulary.items() if i < 256 + len(pairs)}
    return tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


class ChunkTokenizer:
    """Encode texts with a byte-level ``tokenizers`` file, giving the ids of that library.

    Texts of common characters go whole through a faster encoder.  Others are cut at
    single spaces between two other characters, where a new token always begins, and
    the ids of their words are remembered.  A text that names a special token, such as
    an end-of-text mark, is left to the library, which gives that token's id.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _word_encoder(path)
        self.known: dict[str, bytes] = {}  # ids of a word and the space before it

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if any(name in text for name in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if self.words and _COMMON.fullmatch(text) and not _LONG_RUN.search(text):
            return array("I", self.words.encode_ordinary(text)).tobytes()
        return self._by_words(text)

    def _by_words(self, text: str) -> bytes:
        """Ids of ``text``, put together from those of its words."""
        first, *words = text.split(" ")
        ids = list(map(self.known.get, words))
        if None in ids:
            new = {w for w, found in zip(words, ids) if found is None}
            if first[-1:].isspace() or not all(w and not w[0].isspace() and not w[-1].isspace() for w in new):
                # Some space stands beside other white space and may belong to it.
                first, *words = _BARE_SPACE.sub("\0", text).split("\0") if "\0" not in text else [text]
                new = {w for w in words if w not in self.known}
            ids = self._learn(words, new)
        elif first[-1:].isspace():
            return self._ids(text)
        return self._ids(first) + b"".join(ids)

    def _learn(self, words: list[str], new: set[str]) -> list[bytes]:
        """Ids of all ``words``, keeping those of the ``new`` ones."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
            new = set(words)
        for word in new:
            self.known[word] = self._ids(" " + word)
        ids = [self.known[w] for w in words]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        return ids

    def _ids(self, text: str) -> bytes:
        if self.words and _LATIN.fullmatch(text, text.startswith(" ")):
            ids = self.words.encode_ordinary(text)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()
