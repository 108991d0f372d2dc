"""Bit packing for unsigned integers at a fixed width of 1 to 32 bits, least significant bit first.

A group of eight values is always byte-aligned, so packing and unpacking loop over the eight
positions in a group and are vectorised across groups.
"""

import numpy as np

GROUP_SIZE = 8


def bits_needed(id_count: int) -> int:
    """Return the minimum bit width that can represent every id below `id_count`."""
    return max((id_count - 1).bit_length(), 1)


def packed_size(count: int, bit_width: int) -> int:
    """Return the size in bytes of `count` packed values."""
    return -(-count * bit_width // 8)


def pack(values: np.ndarray, bit_width: int) -> bytes:
    """Pack values into `bit_width` bits each, zero-padding the last byte."""
    if int(values.max(initial=0)) >> bit_width:
        raise ValueError(f"{values.max()} does not fit in {bit_width} bits")
    groups = np.pad(values, (0, -len(values) % GROUP_SIZE)).reshape(-1, GROUP_SIZE)
    packed = np.zeros((bit_width, len(groups)), np.uint8)
    for position in range(GROUP_SIZE):
        first_byte, shift = divmod(position * bit_width, 8)
        shifted = groups[:, position].astype(np.uint64) << shift
        for byte in range(packed_size(1, shift + bit_width)):
            packed[first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.T.tobytes()[: packed_size(len(values), bit_width)]


def unpack(data: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first `count` values as little-endian 32-bit integers."""
    if len(data) < packed_size(count, bit_width):
        raise ValueError(
            f"{len(data)} bytes are too few for {count} values of {bit_width} bits"
        )
    num_groups = -(-count // GROUP_SIZE)
    # Pad the buffer because each value is read as a 64-bit word that may overrun the last group.
    padded = data.ljust((num_groups + 1) * bit_width + 8, b"\0")
    values = np.empty((num_groups, GROUP_SIZE), "<u4")
    for position in range(GROUP_SIZE):
        first_byte, shift = divmod(position * bit_width, 8)
        words = np.ndarray(num_groups, "<u8", padded, first_byte, bit_width)
        values[:, position] = words >> shift & (1 << bit_width) - 1
    return values.reshape(-1)[:count]
