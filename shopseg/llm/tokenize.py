"""Token ids of whole texts from a byte-level BPE file, with words remembered."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_UNUSUAL = re.compile(rf"[^\t\n\r\x20-\x7e{_LETTERS}¡¿«»·°‐-‧€]")
#: The split of byte-level BPE, for texts without unusual characters.
_WORDS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+")
_SPECIAL = re.compile(r"<\|")


#: Byte-level BPE writes each byte as a character: visible ones as themselves, the others from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_AS_CHARACTER = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class _Known(dict):
    """Ids of words already met, as bytes; emptied when it holds `most` words."""

    def __init__(self, tokenizer: Tokenizer, most: int):
        self.model, self.most = tokenizer.model, most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        pieces = self.model.tokenize(word.encode().decode("latin-1").translate(_AS_CHARACTER))
        ids = self[word] = b"".join(piece.id.to_bytes(4, "little") for piece in pieces)
        return ids


class Encoder:
    """Gives the same ids as the file's own tokenizer, several times as fast on prose.

    The file must hold a byte-level BPE that splits at words. Texts with
    characters outside Latin script and common punctuation, or with what could be
    a special token, go to the tokenizer whole.
    """

    def __init__(self, path: str, most_words: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.known = _Known(self.tokenizer, most_words)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if _UNUSUAL.search(text) or _SPECIAL.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.known.__getitem__, _WORDS.findall(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each file and Python process."""
    return Encoder(path)


_CASED = "A-Za-zÀ-ÖØ-öø-ÿ"
_FOLDED = "a-zß-öø-ÿ"
_FOREIGN = re.compile(rf"[^\t\n\r\x20-\x7e{_CASED}¡¿«»·°‐-‧€]")
#: The split of a byte-level BPE whose words end in a mark, for lower-case texts without foreign characters.
_ENDED_WORDS = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{_FOLDED}]+|[0-9]|[^\s{_FOLDED}0-9]+")


class LowerCaseEncoder(Encoder):
    """As `Encoder`, for a file that folds case, drops white space and marks the ends of words."""

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if _FOREIGN.search(text) or _SPECIAL.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.known.__getitem__, _ENDED_WORDS.findall(text.lower())))


@lru_cache(maxsize=2)
def lower_case_encoder(path: str) -> LowerCaseEncoder:
    """One encoder for each file and Python process."""
    return LowerCaseEncoder(path)
