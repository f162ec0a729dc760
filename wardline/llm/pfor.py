"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit values (Zukowski et al., 2006).

Values are encoded in blocks of 128, little-endian throughout::

    minimum u32 | width u8 | exceptions u8 | patch bytes u8
    128 deltas from the minimum, each truncated to its low ``width`` bits
    per exception: its position in the block u8, and its remaining high bits in ``patch bytes`` bytes

Each block uses the smallest bit width that fits a given percentile of its deltas. Encoding is
vectorized across blocks with the same layout, so there are no per-block or per-value loops.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardline.llm.texts import sizes_to_offsets, positions_within_runs

BLOCK_SIZE = 128
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)
BYTES_PER_BIT = BLOCK_SIZE // 8


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array and return the encoded bytes and the block boundary offsets.

    A partial final block is padded with its last value.
    """
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), mode="edge"
    ).reshape(-1, BLOCK_SIZE)
    minima = blocks.min(axis=1)
    deltas = blocks - minima[:, None]
    sorted_deltas = np.sort(deltas, axis=1)
    widths = _bit_lengths(
        sorted_deltas[:, math.ceil(percentile / 100 * BLOCK_SIZE) - 1]
    )
    patch_bytes = (_bit_lengths(sorted_deltas[:, -1]) - widths + 7) // 8
    block_ids, positions = np.nonzero(
        deltas > ((1 << widths) - 1).astype(np.uint32)[:, None]
    )
    exception_counts = np.bincount(block_ids, minlength=len(blocks))
    headers = np.rec.fromarrays(
        [minima, widths, exception_counts, patch_bytes], dtype=HEADER_DTYPE
    )

    offsets = sizes_to_offsets(
        HEADER_DTYPE.itemsize
        + widths * BYTES_PER_BIT
        + exception_counts * (1 + patch_bytes)
    )
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    _scatter_rows(
        data, starts, np.frombuffer(headers, np.uint8).reshape(len(blocks), -1)
    )
    for width in np.unique(widths[widths > 0]):
        mask = widths == width
        _scatter_rows(
            data, starts[mask] + HEADER_DTYPE.itemsize, _pack_bits(deltas[mask], width)
        )
    patches = (
        (deltas[block_ids, positions].astype(np.int64) >> widths[block_ids]) << 8
        | positions
    ).astype("<u8")
    patch_starts, patch_sizes = _patch_extents(headers, starts)
    for size in np.unique(patch_sizes):
        mask = patch_sizes == size
        _scatter_rows(
            data, patch_starts[mask], patches[mask, None].view(np.uint8)[:, :size]
        )
    return data, offsets


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets ``starts`` into a flat array of values."""
    headers = _gather_rows(data, starts, HEADER_DTYPE.itemsize).view(HEADER_DTYPE)[:, 0]
    widths = headers["width"].astype(np.int64)
    blocks = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for width in np.unique(widths[widths > 0]):
        mask = widths == width
        blocks[mask] = _unpack_bits(
            _gather_rows(
                data, starts[mask] + HEADER_DTYPE.itemsize, width * BYTES_PER_BIT
            ),
            width,
        )
    patch_starts, patch_sizes = _patch_extents(headers, starts)
    padded = np.zeros((len(patch_starts), 8), np.uint8)
    for size in np.unique(patch_sizes):
        mask = patch_sizes == size
        padded[mask, :size] = _gather_rows(data, patch_starts[mask], size)
    patches = padded.view("<i8")[:, 0]
    block_ids = np.repeat(np.arange(len(starts)), headers["exceptions"])
    blocks[block_ids, patches & 0xFF] |= ((patches >> 8) << widths[block_ids]).astype(
        np.uint32
    )
    blocks += headers["minimum"][:, None]
    return blocks.ravel()


def _patch_extents(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and size of each exception record."""
    counts = headers["exceptions"].astype(np.int64)
    patch_list_starts = (
        starts
        + HEADER_DTYPE.itemsize
        + headers["width"].astype(np.int64) * BYTES_PER_BIT
    )
    sizes = np.repeat(1 + headers["patch_bytes"].astype(np.int64), counts)
    return (
        np.repeat(patch_list_starts, counts) + positions_within_runs(counts) * sizes,
        sizes,
    )


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(blocks.view(np.uint8), bitorder="little").reshape(-1, 32)[
        :, :width
    ]
    return np.packbits(bits, bitorder="little").reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    """Unpack each value by reading the 64-bit word at its first byte, then shifting and masking."""
    byte_offsets, shifts = np.divmod(np.arange(BLOCK_SIZE) * width, 8)
    words = sliding_window_view(np.pad(packed, ((0, 0), (0, 7))), 8, axis=1).view(
        "<i8"
    )[:, byte_offsets, 0]
    return (words >> shifts) & ((1 << width) - 1)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _scatter_rows(data: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> None:
    sliding_window_view(data, rows.shape[1], writeable=True)[starts] = rows


def _gather_rows(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    return sliding_window_view(data, size)[starts]
