"""Deep-shallow sorting of suffixes.

All suffixes of a batch are sorted at once. They start in given groups; a few
passes of multikey quicksort then split every group by its next eight bytes. What
still shares a group has a long common prefix and is ordered by blind tries:
members meet one of their own, and only where they leave it, and by which byte,
places them.
"""

from __future__ import annotations

import numpy as np

#: Passes of eight bytes before the tries take over.
SHALLOW = 3


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number that sorts like them; zeros follow the end."""
    out = np.concatenate((data, np.zeros(7, np.uint8))).astype(np.uint64)
    for shift in (1, 2, 4):
        out = (out[:-shift] << np.uint64(8 * shift)) | out[shift:]
    return out


def common_prefix(words: np.ndarray, a: np.ndarray, b: np.ndarray, known: int, length: int) -> np.ndarray:
    """Bytes that the suffixes at ``a`` and ``b`` share, ``length`` at most; the first ``known`` are equal."""
    out = np.full(len(a), length)
    alike = np.arange(len(a))
    for at in range(known, length, 8):
        differ = words[a[alike] + at] ^ words[b[alike] + at]
        found = np.flatnonzero(differ)
        x = differ[found]
        out[alike[found]] = np.minimum(length, at + sum((x < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8)))
        alike = alike[differ == 0]
    return out


def _changes(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], values[1:] != values[:-1]))


def _split(ranks: np.ndarray, members: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the groups of ``members`` by ``keys``, in place in ``ranks``.

    A rank is the place of its group's first member in the sorted order. Returns
    how to order the members by rank, and which then still share one.
    """
    order = np.lexsort((*reversed(keys), ranks[members]))
    members = members[order]
    old, at = ranks[members], np.arange(len(members))
    group = _changes(old)
    part = group.copy()
    for key in keys:
        part |= _changes(key[order])
    ranks[members] = old + np.maximum.accumulate(np.where(part, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
    return order, ~(part & np.append(part[1:], True))


def suffix_ranks(words: np.ndarray, places: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Rank of each suffix by its group, then by its first ``length`` bytes; equal ones share the smallest rank.

    ``words`` comes from ``eight_bytes`` and must reach ``length + 7`` bytes beyond every place.
    """
    ranks = np.searchsorted(np.sort(groups), groups)
    members = np.argsort(ranks, kind="stable")
    for at in range(0, min(8 * SHALLOW, length // 8 * 8), 8):
        if not len(members):
            return ranks
        order, shared = _split(ranks, members, words[places[members] + at])
        members = members[order][shared]
    known = min(8 * SHALLOW, length // 8 * 8)
    while len(members):
        firsts = np.flatnonzero(_changes(ranks[members]))
        sizes = np.diff(np.append(firsts, len(members)))
        chosen = places[members[np.repeat(firsts + sizes // 2, sizes)]]
        own = places[members]
        shared = common_prefix(words, own, chosen, known, length)
        byte, other = (words[x + np.minimum(shared, length - 1)] >> np.uint64(56) for x in (own, chosen))
        # Smaller ones come before the chosen member, the later the longer they follow it; larger ones after it, the other way round.
        side = np.where(shared == length, 0, np.where(byte < other, shared - length, length - shared))
        order, together = _split(ranks, members, side, np.where(side == 0, np.uint64(0), byte))
        members = members[order][together & (side[order] != 0)]
    return ranks
