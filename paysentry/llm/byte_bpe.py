"""Byte-level BPE using a SentencePiece model built directly from a token ranks file.

Each byte is mapped to a unique character, and each token becomes a piece whose score is its negated
rank. With identity normalisation, SentencePiece then applies exactly the merges the ranks define.
Encoding and decoding each take a single pass with no shuffle.
"""

import base64
import struct
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paysentry.llm.batches import (
    IDS_PER_CHUNK,
    from_binary_buffers,
    pack_ids,
    to_struct_array,
    to_binary_buffers,
    value_lengths,
    offsets_from_lengths,
    cache_per_worker,
    apply_in_chunks,
)
from paysentry.llm.relations import with_struct_fields
from paysentry.llm.span_cache import TEXT_BYTES_PER_PIECE, SpanCache
from paysentry.llm.texts import sanitize_text

# Pre-tokenization pattern for byte-level BPE: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to characters starting at U+0100, none of which SentencePiece treats specially.
_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_TO_BYTE = {char: byte for byte, char in _TO_CHARACTER.items()}


def read_ranks(path: str) -> list[bytes]:
    """Read tokens in rank order from a file with one base64 token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    tokens = [tokens_by_rank.get(rank) for rank in range(len(tokens_by_rank))]
    if None in tokens or not {bytes([byte]) for byte in range(256)} <= set(tokens):
        raise ValueError(f"{path} must rank every single byte and leave no rank out")
    return tokens


def sentencepiece_model(tokens: Sequence[bytes]) -> bytes:
    """Build a serialised BPE model in which each token's id is its rank.

    Field numbers and enum values follow SentencePiece's `ModelProto`.
    """
    pieces = [
        _encode_protobuf_message({1: _token_to_piece(token).encode(), 2: -float(rank)})
        for rank, token in enumerate(tokens)
    ]
    unknown_piece = _encode_protobuf_message({1: b"<unk>", 3: 2})
    bpe_trainer = _encode_protobuf_message({3: 2})
    # Disable the dummy prefix, extra whitespace removal and whitespace escaping.
    identity_normaliser = _encode_protobuf_message({1: b"identity", 3: 0, 4: 0, 5: 0})
    encoded_pieces = b"".join(
        _encode_protobuf_message({1: piece}) for piece in [*pieces, unknown_piece]
    )
    return encoded_pieces + _encode_protobuf_message(
        {2: bpe_trainer, 3: identity_normaliser}
    )


def with_token_ids(
    docs_df: DataFrame,
    tokens: Sequence[bytes],
    *,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize `text` into a `token_ids` column, encoding each `SPLIT_PATTERN` match separately.

    The ids are an array, or little-endian uint32 bytes if `packed` is set. If `decode` is set, the
    same Python worker also adds the `decoded` column, as `with_decoded` would.

    No special tokens are used. Null or empty text yields no ids, and text is never truncated. Ties
    between equally ranked merges go to the leftmost. Duplicate rows get identical ids. Existing
    columns with the output names are overwritten and all others are preserved. Empty input returns
    an empty DataFrame.
    """
    get_codec = cache_per_worker(
        docs_df.sparkSession, _BpeCodec, sentencepiece_model(tokens)
    )

    def encode(texts: pa.Array) -> pa.Array:
        id_lists = get_codec().spans.token_ids(texts)
        decoded_field = {"decoded": get_codec().decode(id_lists)} if decode else {}
        return to_struct_array(
            token_ids=pack_ids(id_lists) if packed else id_lists, **decoded_field
        )

    schema = (
        f"token_ids {'binary' if packed else 'array<int>'}"
        + ", decoded binary" * decode
    )
    return with_struct_fields(
        docs_df, apply_in_chunks(encode, sanitize_text(), schema, TEXT_BYTES_PER_PIECE)
    )


def with_decoded(encoded_df: DataFrame, tokens: Sequence[bytes]) -> DataFrame:
    """Decode the `token_ids` array into a binary `decoded` column.

    A null or empty array yields empty bytes. An array containing a null or unknown id yields null.
    """
    get_codec = cache_per_worker(
        encoded_df.sparkSession, _BpeCodec, sentencepiece_model(tokens)
    )
    ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
    decoded = apply_in_chunks(
        lambda id_lists: get_codec().decode(id_lists), ids, "binary", IDS_PER_CHUNK
    )
    return encoded_df.withColumn("decoded", decoded)


class _BpeCodec:
    """Per-worker encoder and decoder backed by a SentencePiece model."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.unk_id())))
        vocab = {piece: [rank] for rank, piece in enumerate(pieces)}
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall

        def encode(spans: list[str]) -> list[int]:
            """Encode spans. An in-vocabulary pre-token keeps its id even if no merges produce it."""
            pre_tokens = [
                _token_to_piece(match.encode())
                for span in spans
                for match in pre_tokenize(span)
            ]
            merged_ids = iter(
                processor.encode(
                    [p for p in pre_tokens if p not in vocab], num_threads=1
                )
            )
            return [
                rank
                for piece in pre_tokens
                for rank in vocab.get(piece) or next(merged_ids)
            ]

        self.spans = SpanCache(encode, [len(piece) for piece in pieces])
        self._bytes = pa.array(
            [piece.translate(_TO_BYTE).encode("latin-1") for piece in pieces]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        list_offsets = offsets_from_lengths(value_lengths(id_lists))
        is_unknown = (ids < 0) | (ids >= len(self._bytes))
        data, byte_offsets = to_binary_buffers(
            self._bytes.take(np.where(is_unknown, 0, ids))
        )
        has_unknown = np.diff(offsets_from_lengths(is_unknown)[list_offsets]) > 0
        return from_binary_buffers(data, byte_offsets[list_offsets]).take(
            pa.array(np.arange(len(id_lists)), mask=has_unknown)
        )


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_CHARACTER)


def _encode_protobuf_message(fields: dict[int, int | float | bytes]) -> bytes:
    """Serialise a mapping of field numbers to values in protobuf wire format."""
    encoded = b""
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
