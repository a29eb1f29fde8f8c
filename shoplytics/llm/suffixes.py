"""Suffix arrays of byte strings in NumPy: Larsson-Sadakane refinement and Kasai's common prefixes."""

from __future__ import annotations

import numpy as np

FIRST_BYTES = 8


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The positions of ``data`` in the order of the suffixes that start there.

    The suffixes are sorted by their first bytes. Then every group that is still equal is sorted by the rank of what follows,
    which doubles the compared length each time; suffixes that are alone in their group are not touched again.
    """
    n, known = len(data), FIRST_BYTES
    padded = np.concatenate((data, np.zeros(FIRST_BYTES, np.uint8)))
    first_bytes = np.zeros(n, np.uint64)
    for k in range(FIRST_BYTES):
        first_bytes = (first_bytes << np.uint64(8)) | padded[k : k + n]
    order = np.argsort(first_bytes)
    leads = _changes(first_bytes[order])
    rank = np.empty(n, np.int64)
    rank[order] = _leaders(leads)
    places = np.arange(n)
    while len(places := places[~(leads & np.append(leads[1:], True))]):
        members = order[places]
        after = members + known
        # What starts beyond the end is empty and comes first, the shortest suffix before the others.
        follows = np.where(after < n, rank[np.minimum(after, n - 1)], n - 1 - after) + known + 1
        both = rank[members] * (n + known + 1) + follows
        sorting = np.argsort(both)
        members = members[sorting]
        order[places] = members
        leads = _changes(both[sorting])
        rank[members] = places[_leaders(leads)]
        known *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, begins: np.ndarray, most: int) -> np.ndarray:
    """For each position, how many bytes its suffix shares with the one before it in ``order``, up to ``most``.

    A suffix shares at most one byte less than the one that starts a byte earlier, so a comparison goes on where the last
    one ended. ``begins`` cuts the data into strips that are walked side by side.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    lengths = np.diff(np.append(begins, n))
    by_length = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[by_length], lengths[by_length]
    shared, held = np.zeros(n, np.int32), np.zeros(len(begins), np.int64)
    for step in range(int(lengths.max(initial=0))):
        count = int(np.searchsorted(-lengths, -step, "left"))
        here = begins[:count] + step
        other = before[here]
        held = np.maximum(held[:count] - 1, 0)
        held[other < 0] = 0
        growing = np.flatnonzero((other >= 0) & (held < most))
        while len(growing):
            x, y = here[growing] + held[growing], other[growing] + held[growing]
            inside = np.maximum(x, y) < n
            same = inside & (data[np.where(inside, x, 0)] == data[np.where(inside, y, 0)])
            growing = growing[same]
            held[growing] += 1
            growing = growing[held[growing] < most]
        shared[here] = held
    return shared


def _changes(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _leaders(leads: np.ndarray) -> np.ndarray:
    """The place of the first member of each one's group."""
    return np.maximum.accumulate(np.where(leads, np.arange(len(leads)), 0))
