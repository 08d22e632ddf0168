"""Bit votes of many 64-bit hashes, counted with numpy."""

from __future__ import annotations

import numpy as np

# Row b holds the eight bits of the byte b, least significant first.
_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def bit_votes(hashes: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """The (weighted) number of hashes in which each of the 64 bits is set, lowest bit first.

    Counts byte values per byte position first, so the work per hash is eight counts.
    """
    octets = np.ascontiguousarray(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    votes = [np.bincount(octets[:, i], weights, minlength=256) @ _BITS for i in range(8)]
    return np.concatenate(votes)


def pack_bits(flags: np.ndarray) -> int:
    """The unsigned integer whose bits, lowest first, are ``flags``."""
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
