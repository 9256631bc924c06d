"""Token ids of whole texts, by a byte-level vocabulary file and a memory of words seen before."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import tiktoken

#: How a byte-level tokenizer of this kind cuts a text before it merges bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The token that this vocabulary adds to those made of bytes.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


class _Unsplittable(Exception):
    """A blank lies beside a space, so the text can't be cut at that space."""


class TokenEncoder(dict):
    """Encodes texts to native unsigned 32-bit ids.

    ``vocabulary`` is a file of lines ``base64(token) rank``, the rank being the token's id. ``special``
    maps the strings of special tokens to their ids; others in a text are plain text. A new
    token always starts at a space between two visible characters, so a text is cut there, and this
    dictionary maps the parts (without that space) to their ids. It keeps the first ``remembered``
    parts, which include all frequent ones.
    """

    def __init__(self, vocabulary: str, special: dict[str, int] | None = None, remembered: int = 500_000):
        super().__init__()
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = special or {}
        self.cuts = re.compile("|".join(f"({re.escape(token)})" for token in self.special) or r"(?!)")
        self.remembered = remembered

    def _ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace() or part[-1].isspace():
            raise _Unsplittable
        ids = self._ids(" " + part)
        if len(self) < self.remembered and len(part) <= 64:
            self[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, four bytes each; NULL is empty."""
        if not text:
            return b""
        if self.special and self.cuts.search(text):
            parts = filter(None, self.cuts.split(text))
            return b"".join(array("I", [self.special[part]]).tobytes() if part in self.special else self.encode(part) for part in parts)
        first, *parts = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self._ids(first) + b"".join(map(self.__getitem__, parts))
            except _Unsplittable:
                pass
        return self._ids(text)


@lru_cache(maxsize=2)
def token_encoder(vocabulary: str, with_special: bool = False) -> TokenEncoder:
    """One encoder per Python process, so that later tasks find the words of earlier ones."""
    return TokenEncoder(vocabulary, SPECIAL_TOKENS if with_special else None)


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
