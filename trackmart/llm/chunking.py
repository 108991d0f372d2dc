"""Content-defined chunking: split text where a rolling hash falls below a threshold.

Boundaries depend only on local content, so a passage yields the same chunks at any offset.
Uses the gear hash from Xia et al., "FastCDC" (2016), with a 16-byte window.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash

_WINDOW_BYTES = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Target average (`mean_bytes`) and minimum (`min_bytes`) chunk sizes.

    Smaller chunks detect shorter duplicate passages, but produce more rows and more chunk
    boundaries to repair.
    """

    mean_bytes: int = 1024
    min_bytes: int = 128

    def __post_init__(self):
        if not 0 < self.min_bytes < self.mean_bytes <= 1 << _WINDOW_BYTES:
            raise ValueError(
                f"sizes must satisfy 0 < min_bytes < mean_bytes <= {1 << _WINDOW_BYTES}"
            )

    def spans(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Return the chunk byte ranges of UTF-8 text; empty if it is shorter than `min_bytes`.

        A boundary may split a word, but never a multi-byte character.
        """
        if len(text) < self.min_bytes:
            return iter(())
        data = np.frombuffer(text, np.uint8)
        threshold = (1 << _WINDOW_BYTES) // (self.mean_bytes - self.min_bytes)
        candidates = np.flatnonzero(_rolling_hashes(data) < threshold)
        is_char_start = data[candidates] & 0xC0 != 0x80
        boundaries = [0]
        for position in candidates[is_char_start].tolist():
            if (
                boundaries[-1] + self.min_bytes
                <= position
                <= len(text) - self.min_bytes
            ):
                boundaries.append(position)
        return itertools.pairwise([*boundaries, len(text)])


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = 2 * hash + gear[byte]` at each position by doubling the window four times."""
    hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes
