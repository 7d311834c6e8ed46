"""Hamming distances of many fingerprint pairs at once, bit-sliced.

Bit planes are stored vertically: plane k holds bit k of all fingerprints, 64
of them in a machine word.  One XOR of two words compares a bit of 64 pairs,
and carry-save adders count the differing bits of all 64 in a few bitwise
operations.  Words whose pairs have all exceeded the radius are dropped.
"""

from __future__ import annotations

import numpy as np

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _pack(bits: np.ndarray) -> np.ndarray:
    """Booleans along the last axis as little-endian words of 64, with one
    word of zeros behind."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    room = [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8 + 8)]
    return np.pad(packed, room).view(np.uint64)


def planes(fps: np.ndarray) -> np.ndarray:
    """The 64 bit planes of ``fps``, highest plane last."""
    bits = np.unpackbits(fps.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return _pack(np.ascontiguousarray(bits.T))


def within(sliced: np.ndarray, wanted: np.ndarray, shift: int, radius: int) -> np.ndarray:
    """Positions i of ``wanted`` (booleans) where fingerprints i and
    ``i + shift`` differ in at most ``radius`` bits."""
    over = ~_pack(wanted)[:-1]
    live = np.flatnonzero(over != ALL)
    over = over[live]
    skip, bit = divmod(shift, 64)
    digits = radius.bit_length()
    # Counters start so that they overflow at the first bit beyond the radius.
    start = (1 << digits) - 1 - radius
    count = [np.full(len(live), ALL if start >> i & 1 else np.uint64(0)) for i in range(digits)]
    width = sliced.shape[1]
    for k in range(64):
        plane, at = sliced[k], live + skip
        other = plane[np.minimum(at, width - 1)]
        if bit:
            other = other >> np.uint64(bit) | plane[np.minimum(at + 1, width - 1)] << np.uint64(64 - bit)
        carry = plane[live] ^ other
        for i in range(digits):
            count[i], carry = count[i] ^ carry, count[i] & carry
        over |= carry
        if k % 8 == 7:
            keep = over != ALL
            if not keep.all():
                live, over, count = live[keep], over[keep], [c[keep] for c in count]
            if not len(live):
                return live
    bits = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, place = np.nonzero(bits)
    return live[word] * 64 + place


def _settle(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[parent], parent):
        parent = up
    return parent


def linked_groups(keys: np.ndarray, fps: np.ndarray, radius: int) -> np.ndarray:
    """For each row, the first row that it reaches over links.

    ``keys`` are sorted; rows with equal keys are linked when their ``fps``
    differ in at most ``radius`` bits.  Pairs already joined over other rows
    are not compared again, so a dense group costs about one link a row.
    """
    root = np.arange(len(keys))
    if len(keys) < 2:
        return root
    first = np.searchsorted(keys, keys, "left")
    size = np.searchsorted(keys, keys, "right") - first
    at, low = np.flatnonzero(size > 1), 1
    while len(at):
        sliced, own = planes(fps[at]), keys[at]
        for shift in range(low, min(2 * low, int(size[at].max()))):
            ahead, behind = at[:-shift], at[shift:]
            wanted = (own[:-shift] == own[shift:]) & (root[ahead] != root[behind])
            if not wanted.any():
                continue
            for i in within(sliced, wanted, shift, radius):
                a, b = int(root[ahead[i]]), int(root[behind[i]])
                while root[a] != a:
                    a = int(root[a])
                while root[b] != b:
                    b = int(root[b])
                root[max(a, b)] = min(a, b)
            root = _settle(root)
        low *= 2
        at = at[size[at] > low]
    return root
