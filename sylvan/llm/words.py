"""Words of many texts at once, as arrays.

The words of a list of texts are numbered exactly, by comparing their bytes,
so that everything built on the numbers is exact too.  Every different word
also has a 64-bit key, the same in all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def key_of(value: bytes) -> int:
    """A 64-bit key of bytes for which nobody can make up a second value."""
    return int.from_bytes(blake2b(value, digest_size=8).digest(), "little")


@dataclass
class Words:
    """The words of some texts in order."""

    number: np.ndarray  # of each word in ``distinct``
    text: np.ndarray  # number of the text each word is in
    piece: np.ndarray  # rises where a break or a new text lies between two words
    distinct: pa.Array  # the different words, as bytes

    def keys(self) -> np.ndarray:
        """Key of every word."""
        return np.array([key_of(w) for w in self.distinct.to_pylist()], np.uint64)[self.number]


def split_words(texts: list[bytes], breaks: bytes = b"", spaces: bytes = SPACES) -> Words:
    """Words of ``texts``: runs without a byte of ``spaces`` or ``breaks``."""
    joined = b" ".join([b"", *texts, b""])
    codes = np.frombuffer(joined, np.uint8)
    kind = np.zeros(256, np.uint8)
    kind[list(spaces)] = 1
    kind[list(breaks)] = 2
    kinds = kind[codes]
    inside = kinds == 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    letters = np.ascontiguousarray(codes[inside])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    text_starts = np.cumsum([1] + [len(t) + 1 for t in texts])
    text = np.searchsorted(text_starts, starts, side="right") - 1
    piece = text + np.cumsum(kinds == 2)[starts] if breaks else text
    return Words(words.indices.to_numpy(zero_copy_only=False).astype(np.int64), text, piece, words.dictionary)


def joined_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """Key of every ``length`` consecutive words, from the words' keys."""
    count = max(0, len(keys) - length + 1)
    out = np.full(count, length, np.uint64)
    for i in range(length):
        out = mixed(out * _FACTOR + keys[i : i + count])
    return out
