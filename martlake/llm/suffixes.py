"""Sorting of suffixes by the deep-shallow method, for many suffixes at once.

Shallow part: multikey quicksort, with eight bytes as one character.  Groups
that still agree at the shallow depth go to the deep part, blind tries: a group
follows the path of one member, all others leave it at the first byte where
they differ, and only that place and byte are kept to order them.
"""

from __future__ import annotations

import numpy as np

#: Bytes that are sorted by quicksort before the tries take over.
SHALLOW = 16
#: Zero bytes that a text needs after its last suffix.
PADDING = 16


def _words(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Eight bytes from each start, as numbers that order like the bytes."""
    return np.ndarray(len(text) - 7, ">u8", text, strides=(1,))[starts].astype(np.uint64)


def _groups(places: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """For each place the first place of its run of equal keys, which serves as the group's number."""
    starts = np.ones(len(places), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return places[np.maximum.accumulate(np.where(starts, np.arange(len(places)), 0))]


def _first_difference(text: np.ndarray, a: np.ndarray, b: np.ndarray, start: int, depth: int) -> np.ndarray:
    """The first place from ``start`` on where suffixes a and b differ; ``depth`` if there is none before."""
    at = np.full(len(a), depth)
    open_, place = np.arange(len(a)), start
    while len(open_) and place < depth:
        other = _words(text, a[open_] + place) ^ _words(text, b[open_] + place)
        differs = other > 0
        # the highest set bit tells the first byte; frexp finds it after dropping to 53 bits
        high = other[differs]
        byte = 7 - ((np.frexp((high >> np.uint64(11)).astype(np.float64))[1] + 10) // 8)
        byte[high >> np.uint64(11) == 0] = np.where(high[high >> np.uint64(11) == 0] >> np.uint64(8) > 0, 6, 7)
        at[open_[differs]] = np.minimum(place + byte, depth)
        open_, place = open_[~differs], place + 8
    return at


def sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes at ``starts`` by their first ``depth`` bytes.

    ``text`` is an array of bytes with ``depth + PADDING`` bytes after every
    start.  Returns the order and, along it, the number of each suffix's group:
    equal numbers mean equal first ``depth`` bytes.
    """
    places = np.arange(len(starts))
    order, group = places.copy(), np.zeros(len(starts), np.int64)
    shallow = min(SHALLOW, depth // 8 * 8)
    for at in range(0, shallow, 8):
        word = _words(text, starts[order] + at)
        by = np.lexsort((word, group))
        order, group = order[by], _groups(places, group[by], word[by])
    todo = places[np.bincount(group, minlength=len(group))[group] > 1]
    while len(todo):  # one level of all groups' tries in each pass
        mine, own = group[todo], starts[order[todo]]
        leader = starts[order[mine]]
        place = _first_difference(text, leader, own, shallow, depth)
        byte, led = text[own + place].astype(np.int64), text[leader + place]
        # smaller suffixes leave the leader's path early first, larger ones late first
        middle = depth << 8 | 255
        rank = np.where(byte < led, place << 8 | byte, middle + 1 + (depth - place << 8 | byte))
        rank[place == depth] = middle
        by = np.lexsort((rank, mine))
        order[todo], rank = order[todo[by]], rank[by]
        group[todo] = _groups(todo, mine, rank)
        todo = todo[(rank != middle) & (np.bincount(group[todo], minlength=len(group))[group[todo]] > 1)]
    return order, group
