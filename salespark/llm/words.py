"""Counting the words of UTF-8 texts without decoding them."""

from __future__ import annotations

from collections import Counter

#: Bytes of a text that are split into words at a time.
PIECE = 4 << 20


def word_table(parts_words: set[int]) -> bytes:
    """A table for ``bytes.translate`` that lowers A to Z and turns the given bytes into spaces."""
    return bytes(0x20 if b in parts_words else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def count_words(text: bytes, table: bytes, piece: int = PIECE) -> Counter:
    """How often each word occurs in a text. A long text is split piece by piece, between two words."""
    text = text.translate(table)
    if len(text) <= piece:
        return Counter(text.split())
    counts, start = Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + piece)
        end = len(text) if end < 0 else end
        counts.update(text[start:end].split())
        start = end
    return counts
