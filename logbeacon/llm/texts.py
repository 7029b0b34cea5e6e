"""Vectorised views of text columns inside Python tasks.

A batch of texts arrives as one Arrow buffer.  ``text_blocks`` cuts it into
runs of whole documents of a few megabytes, so that numpy temporaries stay
small however long the batch is; a document longer than a block gets a block
of its own.  Words are runs of bytes other than ASCII white space
(0x20, 0x09-0x0D), which never occur inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
IS_CHAR_START = (np.arange(256) & 0xC0) != 0x80

# Rolling-hash parameters: a random 64-bit value per byte and an odd base.
_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(0x9E3779B97F4A7C15)
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class TextBlock:
    """Documents ``first`` .. ``first + len(bounds) - 1`` of a batch as one byte array."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.bounds) - 1

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """Count the set flags of each document's bytes."""
        total = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def per_doc_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum a number per byte over each document."""
        total = np.zeros(len(values) + 1, dtype=np.float64)
        np.cumsum(values, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        """Document number (within the block) of each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole documents; a null text counts as empty."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + block_bytes, side="right")) - 1)
        yield TextBlock(lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def span_starts(block: TextBlock, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes, cut at document bounds."""
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[block.bounds] = True
    cuts = np.flatnonzero(edge)
    keep = inside[cuts[:-1]] if len(cuts) > 1 else np.zeros(0, dtype=bool)
    return cuts[:-1][keep], cuts[1:][keep]


def word_spans(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words of a block, as byte positions."""
    if not len(block.data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return span_starts(block, ~IS_SPACE[block.data])


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(max(n, 1), dtype=np.uint64)
    filled = 1
    while filled < n:
        step = min(filled, n - filled)
        out[filled : filled + step] = out[:step] * np.uint64(pow(base, filled, 1 << 64))
        filled += step
    return out


_POWERS = _powers(_BASE, BLOCK_BYTES + 1)
_INVERSES = _powers(_INVERSE, BLOCK_BYTES + 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes wherever they stand."""
    n = len(data)
    long = n > BLOCK_BYTES
    powers, inverses = (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1)) if long else (_POWERS, _INVERSES)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts])
