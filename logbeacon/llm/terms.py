"""Terms of a text as ASCII-lower-cased UTF-8 bytes, cut a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

PIECE_BYTES = 1 << 22

_LETTERS = bytes(range(ord("a"), ord("z") + 1))
_DIGITS = b"0123456789"


def _table(kept: bytes) -> bytes:
    """Keep some ASCII characters and all others beyond ASCII; the rest become spaces."""
    lower = (bytes([b]).lower() for b in range(256))
    return b"".join(b if b[0] >= 0x80 or b in kept else b" " for b in lower)


LETTER_RUNS = _table(_LETTERS)
WORD_RUNS = _table(_LETTERS + _DIGITS)


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [raw or b"" for raw in column.cast(pa.large_binary()).to_pylist()]


def pieces(raw: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, as lists that stay small however long the text is."""
    plain, start = raw.translate(table), 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end
