"""CRC-32C (Castagnoli) of many byte strings at once, with NumPy.

Each string is cut into lanes of equal length, padded in front with zero bytes, which
leave a zero register as it is. All lanes advance together, two bytes at a time; lanes of a string are then joined by shifting the register over a lane of zeros.
"""

from __future__ import annotations

import numpy as np

LANE = 256
POLYNOMIAL = 0x82F63B78  # reflected


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    return table


def _advance(register: np.ndarray, columns: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The registers after one more column of bytes or of byte pairs, by the table's size."""
    low, bits = table.size - 1, table.size.bit_length() - 1
    for column in columns:
        register = np.take(table, (register ^ column) & low) ^ (register >> bits)
    return register


def crc32c(strings: list[bytes]) -> np.ndarray:
    """The checksum of each string, as unsigned 32-bit integers."""
    single = _byte_table()
    double = _advance(np.arange(65536, dtype=np.uint32), np.zeros((2, 1), np.uint8), single)
    zeros = np.zeros((LANE // 2, 1), np.uint16)
    over_lane = [_advance(np.arange(256, dtype=np.uint32) << np.uint32(8 * k), zeros, double) for k in range(4)]

    lengths = np.array([len(s) for s in strings], np.int64)
    lanes = np.maximum(1, -(-np.maximum(lengths, 4) // LANE))
    first = np.concatenate([[0], np.cumsum(lanes)]).astype(np.int64)
    data = np.zeros(int(first[-1]) * LANE, np.uint8)
    for string, end in zip(strings, first[1:] * LANE, strict=True):
        data[end - len(string):end] = np.frombuffer(string, np.uint8)
    # The register starts with all bits set: the same as inverting the first four bytes.
    long = np.flatnonzero(lengths >= 4)
    for k in range(4):
        data[first[long + 1] * LANE - lengths[long] + k] ^= 0xFF
    columns = np.ascontiguousarray(data.view("<u2").reshape(-1, LANE // 2).T)
    each = _advance(np.zeros(columns.shape[1], np.uint32), columns, double)

    out = np.zeros(len(strings), np.uint32)
    for k in range(int(lanes.max(initial=0))):
        rows = np.flatnonzero(lanes > k)
        r = out[rows]
        shifted = over_lane[0][r & 0xFF] ^ over_lane[1][(r >> 8) & 0xFF] ^ over_lane[2][(r >> 16) & 0xFF] ^ over_lane[3][r >> 24]
        out[rows] = shifted ^ each[first[rows] + k]
    out ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(lengths < 4):
        register = np.array([0xFFFFFFFF], np.uint32)
        out[i] = _advance(register, np.frombuffer(strings[i], np.uint8).reshape(-1, 1), single)[0] ^ 0xFFFFFFFF
    return out


def masked(checksums: np.ndarray) -> np.ndarray:
    """Rotated and offset checksums, safe to store beside data that holds checksums itself."""
    return ((checksums >> 15) | (checksums << 17)) + np.uint32(0xA282EAD8)
