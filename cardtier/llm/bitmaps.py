"""Small bitmaps of sets that bound from below how many members two sets do not share."""

from __future__ import annotations

import numpy as np


def parity_bits(own: np.ndarray) -> bytes:
    """A bitmap in which each hash flips one bit: two sets differ in at least as many members as bits.

    It has four to eight bits for each member, so that few differences cancel out.
    """
    size = max(64, 1 << (4 * len(own) - 1).bit_length()) if len(own) else 64
    places = (own >> np.uint64(20) & np.uint64(size - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=size).astype(np.uint8) & 1).tobytes()


def folded(bits: np.ndarray, width: int) -> np.ndarray:
    """Rows of a bitmap brought to ``width`` numbers of 64 bits; a longer one is folded onto itself."""
    return np.bitwise_xor.reduce(bits.reshape(len(bits), -1, width), 1)


def differing_bits(x: bytes, y: bytes) -> int:
    """In how many members two sets differ at least."""
    width = min(len(x), len(y)) // 8
    x, y = (folded(np.frombuffer(bits, "<u8")[None, :], width) for bits in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


class Bitmaps:
    """Bitmaps of a block of sets, kept by width; sets of similar size have equal or neighbouring widths."""

    def __init__(self, bits: list[bytes]):
        self.widths = np.array([len(b) // 8 for b in bits])
        self.rows = {w: np.flatnonzero(self.widths == w) for w in np.unique(self.widths).tolist()}
        self.maps = {w: np.frombuffer(b"".join(bits[i] for i in rows), "<u8").reshape(-1, w) for w, rows in self.rows.items()}
        self.halves = {w: folded(maps, w // 2) for w, maps in self.maps.items() if w > 1}

    def differing(self, x: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows whose sets may be as large as that of row ``x``, and in how many members each differs from it at least."""
        width = int(self.widths[x])
        place = int(np.searchsorted(self.rows[width], x))
        own, found = self.maps[width][place], [(self.rows[width], self.maps[width] ^ self.maps[width][place])]
        if 2 * width in self.rows:
            found.append((self.rows[2 * width], self.halves[2 * width] ^ own))
        if width // 2 in self.rows:
            found.append((self.rows[width // 2], self.maps[width // 2] ^ self.halves[width][place]))
        return (np.concatenate([rows for rows, _ in found]),
                np.concatenate([np.bitwise_count(bits).sum(1, dtype=np.int64) for _, bits in found]))
