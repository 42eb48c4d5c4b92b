"""CRC-32 of many overlapping byte spans at once.

CRC-32 is linear up to a constant: the checksum of a span is the exclusive or of what each
byte contributes at its distance from the span's end, and of a constant for the span's
length. Both come from tables, so all spans of a text are checked with a few array
operations. A span longer than the table is folded block by block.
"""

from __future__ import annotations

import zlib

import numpy as np

from caskflow.llm.words import ragged_positions

BLOCK = 64  # bytes of a span that the position table covers


def _later(register: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Contributions once a further byte follows."""
    return (register >> np.uint32(8)) ^ table[register & np.uint32(255)]


def _position_table() -> np.ndarray:
    """Contribution of each byte by its distance from the end: (BLOCK, 256)."""
    none = zlib.crc32(b"\0")
    rows = [np.array([zlib.crc32(bytes([b])) ^ none for b in range(256)], np.uint32)]
    for _ in range(BLOCK - 1):
        rows.append(_later(rows[-1], rows[0]))
    return np.vstack(rows)


POSITIONS = _position_table()
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def _contributions(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exclusive or of the bytes' contributions to each span of 1 to ``BLOCK`` bytes."""
    ends = np.cumsum(lengths)
    at = ragged_positions(starts, lengths)
    # Distances count down to 0 at the end of each span.
    distance = np.repeat(ends, lengths) - np.arange(1, len(at) + 1)
    return np.bitwise_xor.reduceat(POSITIONS.ravel()[distance << 8 | data[at]], ends - lengths)


def _after_block(register: np.ndarray) -> np.ndarray:
    """Contributions once a whole block of bytes follows."""
    found = np.zeros_like(register)
    for k in range(4):
        # A register's lowest byte acts like the earliest of four bytes that precede the block.
        found ^= POSITIONS[BLOCK - 1 - k][register >> np.uint32(8 * k) & np.uint32(255)]
    return found


def _folded(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Contributions of spans of more than ``BLOCK`` bytes: the blocks of all spans are looked
    up together, then folded from the first, which may be short, to the last."""
    counts = -(-lengths // BLOCK)
    order = np.argsort(-counts, kind="stable")  # spans with blocks left come first
    starts, lengths, counts = starts[order], lengths[order], counts[order]
    first = np.cumsum(counts) - counts
    head = lengths - (counts - 1) * BLOCK
    block = np.arange(counts.sum()) - np.repeat(first, counts)
    sizes = np.where(block == 0, np.repeat(head, counts), BLOCK)
    offset = np.where(block == 0, 0, np.repeat(head, counts) + (block - 1) * BLOCK)
    parts = _contributions(data, np.repeat(starts, counts) + offset, sizes)
    register = parts[first]
    for k in range(1, int(counts[0])):
        left = int(np.searchsorted(-counts, -k, side="left"))
        register[:left] = _after_block(register[:left]) ^ parts[first[:left] + k]
    found = np.empty_like(register)
    found[order] = register
    return found


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data`` (bytes); spans may overlap, none is empty."""
    found = np.empty(len(starts), np.uint32)
    long = np.flatnonzero(lengths > BLOCK)
    if len(long):
        sizes, which = np.unique(lengths[long], return_inverse=True)
        constants = np.array([zlib.crc32(bytes(int(n))) for n in sizes], np.uint32)
        found[long] = _folded(data, starts[long], lengths[long]) ^ constants[which]
    short = np.flatnonzero(lengths <= BLOCK) if len(long) else slice(None)
    starts, lengths = starts[short], lengths[short]
    if len(starts):
        found[short] = _contributions(data, starts, lengths) ^ LENGTHS[lengths]
    return found
