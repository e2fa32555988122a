"""Words of many texts at once, as numpy arrays over their joined bytes.

Words are runs of bytes other than the space and the control characters tab to carriage return, so
UTF-8 texts need no decoding.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

#: Bytes that are hashed at once.
BLOCK = 1 << 20
_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
IS_MARK = np.zeros(256, bool)
IS_MARK[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


class Words:
    """Byte ranges of all words of a block of texts, with the row of the text that each belongs to."""

    def __init__(self, texts: list[bytes]):
        self.texts = len(texts)
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        space = _IS_SPACE[self.data]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        self.row = np.searchsorted(text_ends, self.starts, "right")

    def hashes(self, trimmed: bool = False) -> np.ndarray:
        """A 64-bit hash of each word with A to Z lower-cased, if ``trimmed`` without the punctuation marks in it.

        Sums over the bytes run on from block to block, so memory beyond the result does not follow the text.
        """
        up, down = _powers()
        before, after, factor = (np.empty(len(self.starts), np.uint64) for _ in range(3))
        total, scale = np.uint64(0), 1
        for low in range(0, len(self.data), BLOCK):
            data = _LOWER[self.data[low : low + BLOCK]]
            letters = ~IS_MARK[data] if trimmed else np.ones(len(data), bool)
            place = np.cumsum(letters) - letters
            sums = np.concatenate([[np.uint64(0)], np.cumsum(np.where(letters, _BYTE_CODES[data] * up[place], np.uint64(0)))]) * np.uint64(scale) + total
            own = slice(*np.searchsorted(self.starts, [low, low + len(data)]))
            before[own] = sums[self.starts[own] - low]
            factor[own] = down[place[self.starts[own] - low]] * np.uint64(pow(scale, -1, 1 << 64))
            own = slice(*np.searchsorted(self.ends, [low, low + len(data)], "right"))
            after[own] = sums[self.ends[own] - low]
            total, scale = sums[-1], scale * pow(int(_BASE), int(letters.sum()), 1 << 64) % (1 << 64)
        return mixed((after - before) * factor)


def pieces(text: bytes, most: int = BLOCK) -> list[bytes]:
    """The text cut behind blanks into pieces of about ``most`` bytes; a longer word stays whole."""
    cuts = [0]
    while len(text) - cuts[-1] > most:
        blank = _BLANK.search(text, cuts[-1] + most)
        cuts.append(blank.end() if blank else len(text))
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    bases = _BASE, np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(BLOCK - 1, x)])) for x in bases)
    return up, down
