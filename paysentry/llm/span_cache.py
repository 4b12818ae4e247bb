"""Cache token ids so that a byte-level tokenizer runs once per distinct word, not per occurrence.

The byte-level split pattern always ends a pre-token where whitespace follows non-whitespace, and
where sentence punctuation follows a letter. Texts are split into *spans* at these boundaries, so a
text's token ids are exactly the concatenation of its spans' token ids.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import batched, chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from paysentry.llm.batches import (
    from_binary_buffers,
    to_list_array,
    to_binary_buffers,
    value_lengths,
    offsets_from_lengths,
)

# Encoding uses about 20 times as much memory as the text being processed at once.
TEXT_BYTES_PER_PIECE = 1 << 19

_CACHED_SPANS = 1_400_000
# Each slot stores a span of up to 23 bytes plus its length, and up to 11 ids plus their count.
_KEY_BYTES = 24
_CACHED_IDS = 11
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view(np.uint64)
# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPANS_PER_PHRASE = 16
_PHRASES_PER_CALL = 256


def _cut_table() -> np.ndarray:
    """Build a lookup table of byte pairs that are safe to split, indexed by 256 * left + right."""
    table = np.zeros((256, 256), bool)
    table[:, list(b" \n")] = True
    table[[chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]] = (
        False
    )
    table[np.ix_(list(ascii_letters.encode()), list(b".,!?;:"))] = True
    return table.ravel()


class SpanCache:
    """Tokenizer wrapper with a fixed-size, direct-mapped cache of token ids per span.

    Each span hashes to one slot and evicts the previous entry. The slot stores the span's bytes as
    its key, so a hash collision never causes a false hit.

    Args:
        encode: Encodes each text in a list independently and returns the concatenated token ids.
        token_bytes: Byte length of each token, indexed by token id.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[int]], token_bytes: Sequence[int]
    ):
        self._encode = encode
        self._token_bytes = np.array(token_bytes)
        self._cut_table = _cut_table()
        self._known = np.zeros((_CACHED_SPANS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (_CACHED_SPANS, 1 + _CACHED_IDS), np.min_scalar_type(len(token_bytes))
        )

    def token_ids(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        data, offsets = to_binary_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut(data[:-1], data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = from_binary_buffers(data, boundaries).dictionary_encode()
        packed, packed_offsets = to_binary_buffers(
            self._packed_ids(spans.dictionary).take(spans.indices)
        )
        return to_list_array(
            packed.view(np.int32),
            packed_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _may_cut(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        return self._cut_table[before.astype(np.uint16) << 8 | after]

    def _packed_ids(self, unique_spans: pa.Array) -> pa.Array:
        keys = _build_cache_keys(unique_spans)
        slots = _hash_to_slots(keys, len(self._known))
        is_miss = reduce(np.bitwise_or, (self._known.take(slots, axis=0) ^ keys).T) != 0
        hits = np.flatnonzero(~is_miss)
        misses = np.flatnonzero(is_miss)
        entries = self._ids.take(slots[hits], axis=0)
        cached_ids = entries[:, 1:][
            np.arange(_CACHED_IDS, dtype=entries.dtype) < entries[:, :1]
        ]

        new_spans = unique_spans.take(misses)
        new_ids, id_offsets = self._encoded(new_spans)
        counts = np.diff(id_offsets)
        cacheable = np.flatnonzero(
            (value_lengths(new_spans) < _KEY_BYTES) & (counts <= _CACHED_IDS)
        )
        insert_slots, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        insert_idx = cacheable[first_idx]
        self._known[insert_slots] = keys[misses[insert_idx]]
        self._ids[insert_slots] = np.c_[
            counts[insert_idx],
            _gather_padded_rows(new_ids, id_offsets[insert_idx], _CACHED_IDS),
        ]

        ids = np.concatenate([cached_ids, new_ids], dtype=np.int32)
        packed = from_binary_buffers(
            ids, 4 * offsets_from_lengths(np.append(entries[:, 0], counts))
        )
        inverse_order = np.empty(len(unique_spans), np.int64)
        inverse_order[np.append(hits, misses)] = np.arange(len(unique_spans))
        return packed.take(inverse_order)

    def _encoded(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode spans and return their concatenated token ids with per-span offsets.

        The tokenizer has a fixed overhead per input text, so adjacent spans are joined into short
        phrases wherever they meet at a safe split point.
        """
        data, offsets = to_binary_buffers(spans)
        is_phrase_end = np.ones(len(offsets), bool)
        is_phrase_end[1:-1] = ~self._may_cut(
            data[offsets[1:-1] - 1], data[offsets[1:-1]]
        )
        is_phrase_end[::_SPANS_PER_PHRASE] = True
        phrases = (
            from_binary_buffers(data, offsets[is_phrase_end])
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        id_batches = (
            self._encode(list(batch)) for batch in batched(phrases, _PHRASES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
        return ids, np.searchsorted(
            offsets_from_lengths(self._token_bytes[ids]), offsets
        )


def _build_cache_keys(spans: pa.Array) -> np.ndarray:
    """Build keys from each span's padded bytes and length. Oversized spans always miss."""
    data, offsets = to_binary_buffers(spans)
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = _gather_padded_rows(data, offsets[:-1], _KEY_BYTES).view(np.uint64)
    keys &= _KEY_MASKS.take(sizes, axis=0)
    keys.view(np.uint8)[:, -1] = sizes
    return keys


def _hash_to_slots(keys: np.ndarray, slots: int) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for word in keys.T:
        hashes = (hashes ^ hashes >> 32 ^ word) * _MULTIPLIER
    return ((hashes >> 32) * slots >> 32).view(np.int64)


def _gather_padded_rows(
    values: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Gather `width` values from each start index, zero-padding past the end of the array."""
    return sliding_window_view(np.append(values, np.zeros(width, values.dtype)), width)[
        starts
    ]
