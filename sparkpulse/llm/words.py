"""Words of many texts at once: boundaries, word hashes and hashes of word runs.

The functions work on the UTF-8 bytes of a block of texts with NumPy, inside
Spark's Arrow batches. Hashes are polynomials over prefix sums modulo 2**64,
so the hash of any run of words costs one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18

_CODES = np.arange(256)
# Words end at ASCII white space only.
SPACED_WORD = ~((_CODES == 0x20) | ((_CODES >= 0x09) & (_CODES <= 0x0D)))
# Words hold ASCII letters and digits and everything beyond ASCII.
ALNUM_WORD = (
    ((_CODES >= 0x30) & (_CODES <= 0x39)) | ((_CODES >= 0x41) & (_CODES <= 0x5A))
    | ((_CODES >= 0x61) & (_CODES <= 0x7A)) | (_CODES >= 0x80)
)
_AS_IS = _CODES.astype(np.uint8)
_LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES).astype(np.uint8)

# Odd multipliers: one for bytes, two for word runs (both together give 128 bits).
_BYTE_BASE = 0x9E3779B97F4A7C15
RUN_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)


@dataclass
class Words:
    """Words of a block: text number, position in that text, and hash of each."""

    text: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    counts: np.ndarray


class _Powers:
    """Powers of a base and of its inverse modulo 2**64, as far as needed."""

    def __init__(self, base: int):
        self.base, self.inverse_base = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            factors = np.full(max(n, BLOCK_BYTES + 1), self.base, np.uint64)
            factors[0] = 1
            self.up = np.cumprod(factors, dtype=np.uint64)
            factors[1:] = self.inverse_base
            self.down = np.cumprod(factors, dtype=np.uint64)
        return self.up, self.down


_POWERS = {base: _Powers(base) for base in (_BYTE_BASE, *RUN_BASES)}


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spreads differences in any bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _run_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    up, down = _POWERS[base].upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


def blocks(texts: list[bytes], block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``block_bytes`` each."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > block_bytes:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def hashed_words(texts: list[bytes], word_bytes: np.ndarray, lower: bool = False) -> Words:
    """The words of ``texts``, runs of the bytes marked in ``word_bytes``."""
    data = (_LOWER if lower else _AS_IS)[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    inside = np.concatenate(([False], word_bytes[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = scrambled(_run_sums(data.astype(np.uint64) + np.uint64(1), starts, ends, _BYTE_BASE))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(text_ends, starts, side="right")
    counts = np.bincount(text, minlength=len(texts))
    position = np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    return Words(text, position, hashes, counts)


def run_hashes(words: Words, size: int, base: int = RUN_BASES[0]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    starts = np.arange(n)
    whole = words.text[size - 1 :] == words.text[:n]
    return scrambled(_run_sums(words.hash, starts, starts + size, base) + np.uint64(size)), whole


def span_hashes(words: Words, starts: np.ndarray, ends: np.ndarray, base: int = RUN_BASES[0]) -> np.ndarray:
    """Hash of the words from each start up to its end."""
    return scrambled(_run_sums(words.hash, starts, ends, base) + (ends - starts).astype(np.uint64))


def text_hashes(words: Words, base: int = RUN_BASES[0]) -> np.ndarray:
    """Hash of the whole word sequence of each text."""
    ends = np.cumsum(words.counts)
    return scrambled(_run_sums(words.hash, ends - words.counts, ends, base) + words.counts.astype(np.uint64))


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each ``width`` neighbouring values."""
    out, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        out = pick(out[: len(out) - step], out[step:])
        covered += step
    return out


def winnowed(words: Words, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start words and hashes of the grams that winnowing keeps.

    In every ``window`` consecutive grams of a text the smallest hash is kept
    (all of them when several tie), so two texts that share
    ``gram + window - 1`` words keep a common gram inside them.
    """
    hashes, _ = run_hashes(words, gram)
    span = gram + window - 1
    n = len(words.hash) - span + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = sliding(hashes, window, np.minimum)
    in_one = words.text[span - 1 :] == words.text[:n]
    # The largest minimum of the windows that hold a gram equals its hash if one of them keeps it.
    edge = np.zeros(window - 1, np.uint64)
    reach = sliding(np.concatenate((edge, np.where(in_one, least, 0), edge)), window, np.maximum)
    held = sliding(np.concatenate((edge > 0, in_one, edge > 0)), window, np.maximum)
    kept = np.flatnonzero(held & (reach == hashes))
    return kept, hashes[kept]
