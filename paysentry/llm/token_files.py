"""Read and write Huffman-coded token id files through Spark on any file system.

A token file directory contains two Parquet tables:

- `code`: the canonical code `length` of every `token_id` that occurs.
- `documents`: `doc_id`, `start` (token count of all preceding documents), `n_tokens`, and the
  `checkpoints` and `bits` described in `huffman`. Sorted by `doc_id` within and across files.
"""

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysentry.llm.batches import (
    IDS_PER_CHUNK,
    to_list_array,
    pack_ids,
    value_lengths,
    offsets_from_lengths,
    cache_per_worker,
    chunk_slices,
    apply_in_chunks,
    small_batches,
    unpack_ids,
)
from paysentry.llm.huffman import CanonicalCode, compute_code_lengths
from paysentry.llm.span_cache import TEXT_BYTES_PER_PIECE, SpanCache
from paysentry.llm.texts import sanitize_text
from paysentry.operators.ordered import with_running_aggregates
from paysentry.session import new_workspace_path
from paysentry.sources.folders import Folder

# Caps the size of the collected token counts and the broadcast code table.
_ID_LIMIT = 1 << 22
_PACKED_BYTES_PER_CHUNK = 1 << 18
# Each task buffers a whole row group in memory, and dictionary encoding would not save space here.
_PARQUET_OPTIONS = {"parquet.block.size": 16 << 20, "parquet.enable.dictionary": False}

_CODE_SCHEMA = "token_id long, length byte"
_DOCUMENTS_SCHEMA = (
    "doc_id long, start long, n_tokens long, checkpoints array<long>, bits binary"
)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Encode `text` as `token_ids` using a byte-level BPE `tokenizers` file, and append `end_id`.

    No special tokens are added. Null or empty text yields only `end_id`, and text is never
    truncated. An existing `token_ids` column is overwritten; all other columns are preserved.
    """
    encode = _build_encoder_with_end_id(
        docs.sparkSession, _read_tokenizer_definition(tokenizer_path), end_id
    )
    ids = apply_in_chunks(encode, sanitize_text(), "array<int>", TEXT_BYTES_PER_PIECE)
    return docs.withColumn("token_ids", ids)


def write_token_files(tokenized_df: DataFrame, path: str, max_bits: int = 20) -> None:
    """Write `doc_id` and `token_ids` to a new directory, Huffman-coded by global token frequency.

    The write is atomic. Token ids are computed once and staged in the shared workspace until they
    are compressed. Only the compressed bits are shuffled for sorting.

    Null arrays are stored as empty arrays, and an array is never split across rows. Rows with a
    null `doc_id` sort first. Rows with a duplicate `doc_id` are all kept, ordered by a hash of
    their token ids. A null or negative token id raises an error. Other columns are ignored, and
    empty input produces an empty dataset.
    """

    def validate_and_pack(id_lists: pa.Array) -> pa.Array:
        _check_ids(id_lists.flatten().fill_null(-1).to_numpy())
        return pack_ids(id_lists)

    id_lists = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
    _write_packed(
        tokenized_df,
        apply_in_chunks(validate_and_pack, id_lists, "binary", IDS_PER_CHUNK),
        4,
        path,
        max_bits,
    )


def tokenize_to_files(
    docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0, max_bits: int = 20
) -> None:
    """Combine `tokenize` and `write_token_files` in one step, with the same edge-case handling.

    This is cheaper because Spark only handles ids packed into minimal-width binary values, never
    individual ids.
    """
    definition = _read_tokenizer_definition(tokenizer_path)
    possible_ids = np.array(
        [*Tokenizer.from_str(definition).get_vocab().values(), end_id]
    )
    _check_ids(possible_ids)
    id_bytes = np.min_scalar_type(possible_ids.max()).itemsize
    encode = _build_encoder_with_end_id(docs.sparkSession, definition, end_id)
    packed = apply_in_chunks(
        lambda texts: pack_ids(encode(texts), id_bytes),
        sanitize_text(),
        "binary",
        TEXT_BYTES_PER_PIECE,
    )
    _write_packed(docs, packed, id_bytes, path, max_bits)


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read the `doc_id`, `start`, `n_tokens` and decoded `token_ids` of each document at `path`.

    Ids are returned as an array, or as little-endian uint32 binary if `packed` is true.
    """
    code_table = spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").toArrow()
    code_lengths = np.bincount(
        code_table["token_id"].to_numpy(), code_table["length"].to_numpy()
    ).astype(np.int8)
    get_codec = cache_per_worker(spark, CanonicalCode, code_lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts = batch["n_tokens"].to_numpy()
            for chunk in chunk_slices(token_counts, IDS_PER_CHUNK):
                rows = batch[chunk]
                ids = get_codec().decode(
                    token_counts[chunk], rows["checkpoints"], rows["bits"]
                )
                ids = pack_ids(ids) if packed else ids
                yield rows.drop_columns(["checkpoints", "bits"]).append_column(
                    "token_ids", ids
                )

    documents_df = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    ids_type = "binary" if packed else "array<int>"
    return documents_df.mapInArrow(
        decode, f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    )


def _write_packed(
    docs: DataFrame, packed: Column, id_bytes: int, path: str, max_bits: int
) -> None:
    spark, ids = docs.sparkSession, F.col("token_ids")
    packed_df = docs.select(
        F.col("doc_id").cast("long"), packed.alias("token_ids")
    ).withColumns(
        {
            "n_tokens": (F.length(ids) / id_bytes).cast("long"),
            "content": F.xxhash64(ids),
        }
    )
    staging_dir = Folder(spark, new_workspace_path(spark, "token-ids"))

    def write_tables(output_dir: str) -> None:
        staging_dir.publish(packed_df.write.options(**_PARQUET_OPTIONS).parquet)
        staged_df = spark.read.parquet(staging_dir.path)
        code_lengths = compute_code_lengths(_count_ids(staged_df, id_bytes), max_bits)
        used_ids = np.flatnonzero(code_lengths)
        code_df = spark.createDataFrame(
            pa.table({"token_id": used_ids, "length": code_lengths[used_ids]})
        )
        code_df.coalesce(1).write.parquet(f"{output_dir}/code")

        get_codec = cache_per_worker(spark, CanonicalCode, code_lengths)
        compressed_ids = apply_in_chunks(
            lambda chunk: get_codec().encode(unpack_ids(chunk, id_bytes)),
            ids,
            "checkpoints array<long>, bits binary",
            _PACKED_BYTES_PER_CHUNK,
        )
        compressed_df = staged_df.withColumn("coded", compressed_ids).drop("token_ids")
        ordered_df = with_running_aggregates(
            compressed_df, ["doc_id", "content"], sums={"end": F.col("n_tokens")}
        )
        start_offset = (F.col("end") - F.col("n_tokens")).alias("start")
        writer = ordered_df.select("doc_id", start_offset, "n_tokens", "coded.*").write
        writer.options(**_PARQUET_OPTIONS).parquet(f"{output_dir}/documents")

    try:
        with small_batches(spark):
            if not Folder(spark, path).publish(write_tables):
                raise FileExistsError(f"{path} exists already")
    finally:
        staging_dir.discard()


def _count_ids(packed_df: DataFrame, id_bytes: int) -> np.ndarray:
    """Count the occurrences of each token id, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for chunk in chunk_slices(
                value_lengths(batch["token_ids"]), _PACKED_BYTES_PER_CHUNK
            ):
                ids = (
                    unpack_ids(batch["token_ids"][chunk], id_bytes).flatten().to_numpy()
                )
                previous_totals = totals
                totals = np.bincount(ids, minlength=len(totals))
                totals[: len(previous_totals)] += previous_totals
        used_ids = np.flatnonzero(totals)
        yield pa.record_batch({"token_id": used_ids, "n": totals[used_ids]})

    partial_counts_df = packed_df.select("token_ids").mapInArrow(
        count_partition, "token_id long, n long"
    )
    counts = partial_counts_df.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(counts["token_id"].to_numpy(), counts["n"].to_numpy()).astype(
        np.int64
    )


def _check_ids(ids: np.ndarray) -> None:
    if ids.min(initial=0) < 0 or ids.max(initial=0) >= _ID_LIMIT:
        raise ValueError(f"token ids must be from 0 to {_ID_LIMIT - 1}")


def _read_tokenizer_definition(tokenizer_path: str) -> str:
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if not _supports_span_cache(json.loads(definition)):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer")
    return definition


def _build_encoder_with_end_id(
    spark: SparkSession, definition: str, end_id: int
) -> Callable[[pa.Array], pa.Array]:
    get_encoder = cache_per_worker(spark, _build_encoder, definition)

    def encode(texts: pa.Array) -> pa.Array:
        id_lists = get_encoder().token_ids(texts)
        token_counts = value_lengths(id_lists)
        ids = np.insert(id_lists.flatten().to_numpy(), np.cumsum(token_counts), end_id)
        return to_list_array(ids, offsets_from_lengths(token_counts + 1))

    return encode


def _build_encoder(definition: str) -> SpanCache:
    # Spark allocates one core per task, and each extra thread would use additional memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    byte_lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    byte_lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }

    def encode(texts: list[str]) -> Iterator[int]:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return chain.from_iterable(encoding.ids for encoding in encodings)

    return SpanCache(
        encode,
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)],
    )


def _supports_span_cache(definition: dict) -> bool:
    """Return whether the tokenizer is unaffected by splitting text at `SpanCache` boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(" \n.,!?;:")
            for token in definition.get("added_tokens", [])
        )
    )
