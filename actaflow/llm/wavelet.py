"""Wavelet matrices: token ids in bit planes that answer queries in place.

Plane 0 holds the highest bit of every id.  The next plane holds the next bit
of the same ids, those with bit 0 moved to the front, and so on.  With the
number of ones before a position (``rank``), a query follows an id from plane
to plane: reading one token, counting a token in a range or finding its n-th
occurrence takes one step a plane, whatever the length.

Planes are kept in compressed pieces, with the number of ones before every
512th bit.  A query unpacks one piece a plane and counts within 512 bits.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import zstandard

MAGIC = b"WAVELET2"


#: Bytes of a plane between two rank counts, and in a compressed piece.
STEP, PIECE = 64, 1 << 16
#: Ids that are parted by a bit at a time.
RUN = 1 << 18


class Plane:
    """Bits, first bit lowest, that are unpacked piece by piece."""

    def __init__(self, pieces: list[bytes], ranks: np.ndarray):
        self.pieces, self.ranks = pieces, ranks
        self.open: tuple[int, np.ndarray] = (-1, np.empty(0, np.uint8))

    @classmethod
    def of(cls, bits: np.ndarray) -> Plane:
        packed = np.packbits(bits, bitorder="little")
        whole = np.zeros(-(-len(packed) // STEP) * STEP, np.uint8)
        whole[:len(packed)] = packed
        ones = np.bitwise_count(whole.view(np.uint64)).reshape(-1, STEP // 8).sum(1, dtype=np.int64)
        press = zstandard.ZstdCompressor(level=1).compress
        return cls([press(whole[i:i + PIECE].tobytes()) for i in range(0, len(whole), PIECE)], np.concatenate([[0], np.cumsum(ones)]))

    def bits(self, size: int) -> np.ndarray:
        """All bits."""
        unpress = zstandard.ZstdDecompressor().decompress
        return np.unpackbits(np.frombuffer(b"".join(map(unpress, self.pieces)), np.uint8), count=size, bitorder="little").view(bool)

    def step(self, n: int) -> int:
        """The n-th run of bits between rank counts, as a number."""
        piece, at = divmod(n * STEP, PIECE)
        if self.open[0] != piece:
            self.open = piece, np.frombuffer(zstandard.ZstdDecompressor().decompress(self.pieces[piece]), np.uint8)
        return int.from_bytes(self.open[1][at:at + STEP].tobytes(), "little")

    def ones(self, at: int) -> int:
        """Ones before position ``at``."""
        n, rest = divmod(at, STEP * 8)
        return int(self.ranks[n]) + ((self.step(n) & (1 << rest) - 1).bit_count() if rest else 0)

    def bit(self, at: int) -> int:
        n, rest = divmod(at, STEP * 8)
        return self.step(n) >> rest & 1

    def select(self, bit: int, nth: int) -> int:
        """Position of the nth bit of this kind, from 0; it must exist."""
        counts = self.ranks if bit else np.arange(len(self.ranks)) * STEP * 8 - self.ranks
        n = int(np.searchsorted(counts, nth, "right")) - 1
        bits = np.unpackbits(np.frombuffer(self.step(n).to_bytes(STEP, "little"), np.uint8), bitorder="little")
        return n * STEP * 8 + int(np.flatnonzero(bits == bit)[nth - int(counts[n])])


class Wavelet:
    """A wavelet matrix over ``size`` ids."""

    def __init__(self, size: int, planes: list[Plane]):
        self.size, self.planes = size, planes
        self.zeros = [size - int(p.ranks[-1]) for p in planes]

    @classmethod
    def of(cls, ids: np.ndarray) -> Wavelet:
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        rest = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes = []
        for bit in range(width - 1, -1, -1):
            ones = (rest >> bit & 1).astype(bool)
            planes.append(Plane.of(ones))
            if bit:
                # Faster than indexing by the whole mask, as the positions stay in the processor's cache.
                rest = np.concatenate([np.compress(side[i:i + RUN], rest[i:i + RUN]) for side in (~ones, ones) for i in range(0, len(rest), RUN)])
        return cls(len(ids), planes)

    def ids(self) -> np.ndarray:
        """All ids in order."""
        rest = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for i, plane in enumerate(reversed(self.planes)):
            ones = plane.bits(self.size)
            whole = np.empty_like(rest)
            cut = self.size - int(np.count_nonzero(ones))
            whole[~ones] = rest[:cut]
            whole[ones] = rest[cut:] | (1 << i)
            rest = whole
        return rest

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        out = 0
        for level, plane in enumerate(self.planes):
            bit, ones = plane.bit(at), plane.ones(at)
            at = self.zeros[level] + ones if bit else at - ones
            out = out << 1 | bit
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie after the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for level, plane in enumerate(self.planes):
            first, last = plane.ones(start), plane.ones(end)
            if token >> len(self.planes) - 1 - level & 1:
                start, end = self.zeros[level] + first, self.zeros[level] + last
            else:
                start, end = start - first, end - last
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end``, by default in all."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def find(self, token: int, n: int) -> int:
        """Position of the n-th occurrence of ``token``, from 0; -1 if there is none."""
        start, end = self._range(token, self.size)
        if not 0 <= n < end - start:
            return -1
        at = start + n
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> len(self.planes) - 1 - level & 1
            at = self.planes[level].select(bit, at - self.zeros[level] * bit)
        return at


class Shard(NamedTuple):
    """Documents' ids one after another in a wavelet matrix."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: Wavelet

    def dump(self) -> bytes:
        """One block of a shard file: the magic, then the numbers of ids, planes
        and pieces a plane, then every part as its size and bytes, then a zero
        byte.  Parts are the document ids, their lengths, and for each plane
        its rank counts and pieces."""
        planes = self.tokens.planes
        press = zstandard.ZstdCompressor(level=1).compress
        parts = [press(self.doc_ids.astype("<i8").tobytes()), press(self.lengths.astype("<i8").tobytes())]
        for plane in planes:
            parts += [plane.ranks.astype("<u4").tobytes(), *plane.pieces]
        head = np.array([self.tokens.size, len(planes), len(planes[0].pieces)], "<i8").tobytes()
        return MAGIC + head + b"".join(np.int64(len(p)).tobytes() + p for p in parts) + b"\0"


def load_shards(data: bytes) -> Iterator[Shard]:
    """The blocks of a shard file.  Planes stay compressed."""
    file = io.BytesIO(data)

    def part() -> bytes:
        return file.read(int.from_bytes(file.read(8), "little"))

    while magic := file.read(8):
        if magic != MAGIC:
            raise ValueError("not a shard of token ids, or a damaged one")
        size, planes, pieces = np.frombuffer(file.read(24), "<i8").tolist()
        unpress = zstandard.ZstdDecompressor().decompress
        doc_ids, lengths = (np.frombuffer(unpress(part()), "<i8") for _ in range(2))
        tokens = []
        for _ in range(planes):
            ranks = np.frombuffer(part(), "<u4").astype(np.int64)
            tokens.append(Plane([part() for _ in range(pieces)], ranks))
        file.read(1)
        yield Shard(doc_ids, lengths, Wavelet(size, tokens))
