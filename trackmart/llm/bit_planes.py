"""Bit-sliced integers: one bitmap per bit position, so each word operation processes 64 rows."""

import numpy as np

LANES = 64
ALL_LANES = ~np.uint64(0)


def bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack flags along the last axis into 64-bit words, zero-padding the last word."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    words = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // LANES)), "<u8")
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def bit_planes(values: np.ndarray, bit_width: int) -> np.ndarray:
    """Return the lowest `bit_width` bit planes of non-negative values, least significant first."""
    return np.stack(
        [bitmap((values >> bit & 1).astype(bool)) for bit in range(bit_width)]
    )


def set_bit_positions(words: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits in a bitmap, in ascending order."""
    return np.flatnonzero(
        np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
    )


def carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bitmaps lane-wise and return the sum bits and the carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)
