"""Canonical, length-limited Huffman coding for lists of token ids.

Each list is encoded as one MSB-first bitstream, padded to a byte boundary. A *checkpoint* stores
the bit offset of each block of `BLOCK_IDS` ids, so blocks can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from paysentry.llm.batches import (
    from_binary_buffers,
    to_list_array,
    to_struct_array,
    to_binary_buffers,
    value_lengths,
    offsets_from_lengths,
    run_starts,
    expand_run_lengths,
)

BLOCK_IDS = 256
# A code plus its bit offset within a byte must fit in the decoder's 32-bit window.
LONGEST_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each id's optimal code length, limited to `max_bits`, or 0 if its count is 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990). When counts are tied, the
    lower id gets the longer code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= LONGEST_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids can't have codes of at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    levels, packages = [], leaves[:0]
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int8)
    num_items = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_items].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_items = 2 * (num_items - num_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code built from code lengths, with codes ordered by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.int64)
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        used_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        slot_counts = 1 << (self._width - self._lengths[used_ids])
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[used_ids] = offsets_from_lengths(slot_counts)[:-1].astype(
            np.uint64
        ) << (64 - self._width)
        self._id_starting = np.repeat(used_ids.astype(np.int32), slot_counts)

    def encode(self, id_lists: pa.Array) -> pa.Array:
        """Encode each list of ids as a struct of `checkpoints` and `bits`."""
        ids = id_lists.flatten().to_numpy()
        counts = value_lengths(id_lists)
        list_offsets = offsets_from_lengths(counts)
        bit_offsets = offsets_from_lengths(self._lengths.take(ids))
        byte_offsets = offsets_from_lengths(-(-np.diff(bit_offsets[list_offsets]) // 8))
        bit_pos = bit_offsets[:-1] + np.repeat(
            (8 * byte_offsets - bit_offsets[list_offsets])[:-1], counts
        )

        # A code spans at most two consecutive 32-bit words.
        shifted_codes = self._left_aligned.take(ids) >> (bit_pos & 31).view(np.uint64)
        starts = run_starts(bit_pos >> 5)
        word_idx = bit_pos[starts] >> 5
        word_pairs = np.bitwise_or.reduceat(shifted_codes, starts)
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_idx] = word_pairs >> 32
        words[word_idx + 1] |= word_pairs.astype(np.uint32)

        block_counts = -(-counts // BLOCK_IDS)
        list_idx, block_idx = expand_run_lengths(block_counts)
        checkpoints = (
            bit_offsets[list_offsets[list_idx] + block_idx * BLOCK_IDS]
            - bit_offsets[list_offsets[list_idx]]
        )
        return to_struct_array(
            checkpoints=to_list_array(checkpoints, offsets_from_lengths(block_counts)),
            bits=from_binary_buffers(words.astype(">u4").view(np.uint8), byte_offsets),
        )

    def decode(
        self, counts: np.ndarray, checkpoints: pa.Array, bits: pa.Array
    ) -> pa.Array:
        """Decode lists of `counts` ids, vectorised across blocks with one table lookup per id."""
        data, byte_offsets = to_binary_buffers(bits)
        padded = np.append(data, np.zeros(4, np.uint8))
        windows = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.int64)
        list_idx, block_idx = expand_run_lengths(value_lengths(checkpoints))
        block_sizes = np.minimum(counts[list_idx] - block_idx * BLOCK_IDS, BLOCK_IDS)
        longest_first = np.argsort(-block_sizes, kind="stable")
        bit_pos = (8 * byte_offsets[list_idx] + checkpoints.flatten().to_numpy())[
            longest_first
        ]
        active_counts = np.searchsorted(
            -block_sizes[longest_first], -np.arange(block_sizes.max(initial=0))
        )

        ids_by_step = np.zeros((BLOCK_IDS, len(block_sizes)), np.int32)
        for step, num_active in enumerate(active_counts):
            bit_pos = bit_pos[:num_active]
            lookahead = windows.take(bit_pos >> 3) >> (32 - self._width - (bit_pos & 7))
            ids_by_step[step, :num_active] = ids = self._id_starting.take(
                lookahead & ((1 << self._width) - 1)
            )
            bit_pos += self._lengths.take(ids)
        blocks = ids_by_step.T[np.argsort(longest_first)]
        return to_list_array(
            blocks[np.arange(BLOCK_IDS) < block_sizes[:, None]],
            offsets_from_lengths(counts),
        )
