"""Words and word shingles of many texts at once, as 64-bit hashes in NumPy arrays.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage
return; the letters A to Z are lower-cased first. A shingle is a run of consecutive words; a text with fewer
words than a shingle takes has its whole word sequence as its only shingle, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5
# Texts are hashed in slices of about this many bytes, which bounds the working memory of a task.
SLICE_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)
_WORD_FACTORS = mix(np.arange(1, 65, dtype=np.uint64) * _STEP) | np.uint64(1)


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (one more entry at the end)."""
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]).lower(), dtype=np.uint8)
    begins = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    inside = np.concatenate(([False], (data != 32) & ((data < 9) | (data > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    lengths = ends - starts
    letters = data[inside[1:-1]]
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    offsets = np.arange(len(letters)) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _GOLDEN))
    hashes = mix(np.add.reduceat(_BYTE_VALUES[letters] * powers[offsets], firsts) + lengths.astype(np.uint64))
    return hashes, np.searchsorted(starts, begins[: len(texts) + 1])


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the shingles of one text, in order and with repeats, from the hashes of its words."""
    size = min(size, len(words))
    if size == 0:
        return np.empty(0, np.uint64)
    count = len(words) - size + 1
    total = np.full(count, np.uint64(size))
    for k in range(size):
        total += words[k : k + count] * _WORD_FACTORS[k]
    return mix(total)


def slices(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that together stay near SLICE_BYTES characters; a longer text is alone."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if held and held + n > SLICE_BYTES:
            yield begin, i
            begin, held = i, 0
        held += n
    if begin < len(texts):
        yield begin, len(texts)


def words_by_text(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn."""
    for begin, end in slices(texts):
        words, at = word_hashes(texts[begin:end])
        for i in range(end - begin):
            yield words[at[i] : at[i + 1]]
