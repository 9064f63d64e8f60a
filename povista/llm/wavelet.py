"""A wavelet matrix over token ids: succinct bit planes with rank and select.

The ids are stored as one bit plane per binary digit, highest first; below
each plane, ids whose bit was 0 come before those whose bit was 1, in their
old order. Access, counting and finding occurrences each take one step per
plane, on the compressed planes and a small directory of ones.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

MAGIC = b"WVMX1\0"
_WORD = 512


def _where(chosen: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The chosen ids; Arrow goes through them faster than NumPy."""
    mask = pa.Array.from_buffers(pa.bool_(), len(ids), [None, pa.py_buffer(np.packbits(chosen, bitorder="little"))])
    return pa.array(ids).filter(mask).to_numpy()


class WaveletMatrix:
    """Ids as bit planes; ``planes`` holds each plane's bits packed into bytes."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        self.ones = []
        for plane in planes:
            counts = np.bitwise_count(plane[:len(plane) // (_WORD // 8) * (_WORD // 8)].reshape(-1, _WORD // 8)).sum(1, dtype=np.int64)
            self.ones.append(np.concatenate([[0], np.cumsum(counts)]))
        self.zeros = [size - int(np.bitwise_count(p).sum(dtype=np.int64)) for p in planes]

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        digits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        planes = []
        for k in range(digits - 1, -1, -1):
            bit = (ids & ids.dtype.type(1 << k)).astype(bool)
            planes.append(np.packbits(bit))
            if k:
                ids = np.concatenate([_where(~bit, ids), _where(bit, ids)])
        return cls(len(ids), planes)

    def _rank(self, level: int, i: int) -> int:
        """Ones before place ``i`` of a plane."""
        block = min(i // _WORD, len(self.ones[level]) - 1)
        part = self.planes[level][block * _WORD // 8:(i + 7) // 8]
        more = int(np.bitwise_count(part).sum())
        if i % 8:
            more -= (int(part[-1]) & (0xFF >> i % 8)).bit_count()
        return int(self.ones[level][block]) + more

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[i // 8]) >> (7 - i % 8) & 1
            before = self._rank(level, i)
            i = self.zeros[level] + before if bit else i - before
            value = value << 1 | bit
        return value

    def _range(self, value: int, low: int, high: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` in [low, high) lie below the last plane."""
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, low), self._rank(level, high)
            one = value >> (len(self.planes) - 1 - level) & 1
            low, high = (self.zeros[level] + a, self.zeros[level] + b) if one else (low - a, high - b)
        return low, high

    def count(self, value: int, low: int = 0, high: int | None = None) -> int:
        """Occurrences of ``value`` in places [low, high)."""
        a, b = self._range(value, low, self.size if high is None else high)
        return b - a

    def find(self, value: int, nth: int = 0) -> int:
        """The place of the ``nth`` occurrence (from 0) of ``value``, or -1."""
        low, high = self._range(value, 0, self.size)
        if not 0 <= nth < high - low:
            return -1
        i = low + nth
        for level in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - level) & 1
            i = self._select(level, one, i - self.zeros[level] if one else i)
        return i

    def _select(self, level: int, one: int, nth: int) -> int:
        """The place of the ``nth`` bit equal to ``one`` in a plane."""
        ones = self.ones[level]
        before = ones if one else np.arange(len(ones)) * _WORD - ones
        block = int(np.searchsorted(before, nth, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * _WORD // 8:(block + 1) * _WORD // 8])
        return block * _WORD + int(np.flatnonzero(bits == one)[nth - int(before[block])])

    def decode(self) -> np.ndarray:
        """All ids in order, undone from the last plane up."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k, plane in enumerate(reversed(self.planes)):
            bit = np.unpackbits(plane, count=self.size).view(bool)
            up = np.empty_like(ids)
            zeros = self.zeros[len(self.planes) - 1 - k]
            up[np.flatnonzero(~bit)] = ids[:zeros]
            up[np.flatnonzero(bit)] = ids[zeros:] | ids.dtype.type(1 << k)
            ids = up
        return ids

    def to_bytes(self) -> bytes:
        """Header, then each plane deflated on its own."""
        packed = [zlib.compress(p.tobytes(), 1) for p in self.planes]
        return MAGIC + struct.pack(f"<QI{len(packed)}Q", self.size, len(packed), *map(len, packed)) + b"".join(packed)

    @classmethod
    def from_bytes(cls, data: bytes) -> "WaveletMatrix":
        if data[:len(MAGIC)] != MAGIC:
            raise ValueError("not a wavelet matrix")
        size, levels = struct.unpack_from("<QI", data, len(MAGIC))
        lengths = struct.unpack_from(f"<{levels}Q", data, len(MAGIC) + 12)
        at, planes = len(MAGIC) + 12 + 8 * levels, []
        for n in lengths:
            planes.append(np.frombuffer(zlib.decompress(data[at:at + n]), np.uint8))
            at += n
        return cls(size, planes)
