"""Hashes of all words of many texts at once, for any choice of letters."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

from tagweave.llm.common import mix

#: Words with more bytes are hashed one by one.
LONG = 256
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def letter_table(separators: bytes) -> np.ndarray:
    """What each byte counts as in words: itself, A-Z in lower case, or 0 if it separates words.

    Line breaks always separate, so that their number can stand for the null character where that is a letter.
    """
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 10
    table[list(b"\n" + separators)] = 0
    return table


def find_words(data: np.ndarray, ends: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and stops of the words in UTF-8 ``data``, and the n + 1 offsets between texts.

    ``ends`` are the n + 1 offsets of the texts in ``data``; no word spans two texts.
    """
    letters = table[data]
    inside = letters > 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cut = ends[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    first[cut], last[cut - 1] = inside[cut], inside[cut - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1

    eight = np.ndarray(len(letters) + 1, "<u8", letters.tobytes() + bytes(8), 0, (1,))
    size = stops - starts
    hashes = mix(size.astype(np.uint64))
    for i in np.flatnonzero(size > LONG):
        whole = blake2b(letters[starts[i] : stops[i]].tobytes(), digest_size=8).digest()
        hashes[i] = np.frombuffer(whole, np.uint64)[0]
    left, at = np.arange(len(starts)), 0
    while len(left := left[(size[left] > at) & (size[left] <= LONG)]):
        part = eight[starts[left] + at] & _LOW_BYTES[np.minimum(size[left] - at, 8)]
        hashes[left] = mix(hashes[left] ^ part)
        at += 8
    return hashes, starts, stops, np.searchsorted(starts, ends)
