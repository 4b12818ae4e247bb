"""Build each document's shingle set, globally ordered by ascending document frequency.

Shingles that occur in exactly the same documents are adjacent in that order and always match
together, so they are merged into one weighted *run*. Shingles unique to one document are only
counted. A long text and its near-duplicate therefore compress to a few runs each.

Texts are never shuffled. They are shingled in chunks of a few megabytes, followed by two shuffles:

1. Each chunk emits one posting per distinct shingle to that shingle's hash bucket. A posting refers
   to one document or a document group (`teams` in the schemas), so even a shingle found in a third
   of all documents produces only one posting per chunk.
2. Each bucket assigns its shared shingles to runs and sends the assignments back to the chunks.

A posting is a 64-bit integer: 48 hash bits, in addition to those that select the bucket, and the
index of its first document. Bucket size doesn't grow with the corpus, so at any scale about one
shingle in 10^8 has a hash collision, which matters only if the two documents are already
similar.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from paysentry.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    to_struct_array,
    flatten_list_columns,
    value_lengths,
    offsets_from_lengths,
    chunk_slices,
    run_starts,
    expand_run_lengths,
)
from paysentry.llm.texts import sanitize_text
from paysentry.session import get_shuffle_partitions

_BUCKET_TEXT_BYTES = 12 << 20
_TASK_TEXT_BYTES = 1 << 18
# Per-row overhead that keeps each chunk below 2^15 rows.
_ROW_BYTES = CHUNK_BYTES >> 14

_ROSTER = "roster struct<doc_ids: array<long>, sizes: array<long>, teams: array<array<short>>>"
_POSTINGS = (
    "bucket int, chunk long, postings array<long>, teams array<int>, counts array<short>,"
    f" {_ROSTER}"
)
_REPLIES = (
    "chunk long, firsts array<short>, teams array<int>, frequencies array<long>,"
    f" signatures array<long>, owners array<long>, weights array<int>, {_ROSTER}"
)
_PROFILES = (
    "doc_id long, n_shingles long, profile binary,"
    " runs array<struct<frequency: long, signature: long, owner: long, remaining: long>>"
)


def bucket_count(docs: DataFrame) -> int:
    """Choose a bucket count that balances task load and fits each bucket's shingles in memory."""
    total_bytes = (
        docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 1
    )
    n_tasks = min(
        get_shuffle_partitions(docs.sparkSession), ceil(total_bytes / _TASK_TEXT_BYTES)
    )
    return n_tasks * ceil(total_bytes / (n_tasks * _BUCKET_TEXT_BYTES))


def build_shingle_profiles(
    docs: DataFrame, width: int, threshold: Fraction, n_buckets: int
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `profile` and `runs`.

    `profile` is a digest of the shingle set's size and runs. It is null if the document can't be
    linked because it has no id or shares less than `threshold` of its shingles with the rest of the
    corpus. `runs` is populated in at least one row per profile. Each run holds its document
    `frequency`, a `signature` of those documents, the first of them (`owner`), and the number of
    shingles `remaining` in the set from this run onward.
    """
    # Sort so that chunk boundaries are deterministic across task retries, whatever the input order.
    texts = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("row", F.monotonically_increasing_id())
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(
                value_lengths(batch["text"]) + _ROW_BYTES, CHUNK_BYTES
            ):
                yield _build_postings(batch[chunk], width, n_buckets)

    return (
        texts.mapInArrow(emit_postings, _POSTINGS)
        .repartitionById(
            min(n_buckets, get_shuffle_partitions(docs.sparkSession)), F.col("bucket")
        )
        .groupBy("bucket")
        .applyInArrow(_assign_run_ids, _REPLIES)
        .groupBy("chunk")
        .applyInArrow(
            lambda assignments: _assemble_profiles(assignments, threshold), _PROFILES
        )
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (64-bit shingle hash, text index) pairs, sorted by hash, then index."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    is_word = value_lengths(words) > 0
    word_offsets = offsets_from_lengths(is_word)[
        offsets_from_lengths(value_lengths(word_lists))
    ]
    encoded = words.dictionary_encode()
    vocab_hashes = map(
        xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(vocab_hashes, np.uint64)[
        encoded.indices.to_numpy()[is_word]
    ]
    word_hashes = np.append(word_hashes, np.uint64(0))

    word_counts = np.diff(word_offsets)
    text_idx, position = expand_run_lengths(
        np.maximum(word_counts - width + 1, word_counts > 0)
    )
    start = word_offsets[text_idx] + position
    end = word_offsets[text_idx + 1]
    shingle = np.zeros(len(text_idx), np.uint64)
    for step in range(width):
        shingle = _splitmix64(
            shingle + word_hashes[np.where(start + step < end, start + step, -1)]
        )
    order = np.argsort(shingle, kind="stable")
    order = order[run_starts(shingle[order], text_idx[order])]
    return shingle[order], text_idx[order].astype(np.int16)


def _build_postings(
    chunk: pa.RecordBatch, width: int, n_buckets: int
) -> pa.RecordBatch:
    """Build a chunk's postings: one row per bucket, then one row of chunk metadata (`roster`)."""
    chunk_id = chunk["row"][0].as_py()
    shingle, doc_idx = _hash_shingles(chunk["text"], width)
    shingle_starts = run_starts(shingle)
    doc_counts = np.diff(shingle_starts, append=len(shingle))

    shared_idx = np.flatnonzero(doc_counts > 1)
    group_hash = np.add.reduceat(_splitmix64(doc_idx), shingle_starts)[shared_idx]
    _, first_idx, inverse_idx = np.unique(
        group_hash, return_index=True, return_inverse=True
    )
    group_id = np.zeros(len(shingle_starts), np.int32)
    group_id[shared_idx] = inverse_idx + 1
    group_sizes = doc_counts[shared_idx[first_idx]]
    group_idx, position = expand_run_lengths(group_sizes)
    members = to_list_array(
        doc_idx[shingle_starts[shared_idx[first_idx]][group_idx] + position],
        offsets_from_lengths(group_sizes),
    )
    metadata = to_struct_array(
        doc_ids=to_list_array(chunk["doc_id"], [0, len(chunk)]),
        sizes=to_list_array(
            np.bincount(doc_idx, minlength=len(chunk)), [0, len(chunk)]
        ),
        teams=to_list_array(members, [0, len(members)]),
    )

    bucket = ((shingle[shingle_starts] >> 32) * n_buckets >> 32).astype(np.int32)
    bucket_starts = run_starts(bucket)
    offsets = np.append(bucket_starts, [len(shingle_starts)] * 2)
    posting = (
        _splitmix64(shingle[shingle_starts]).view(np.int64) << 16
        | doc_idx[shingle_starts]
    )
    return pa.record_batch(
        {
            "bucket": np.append(
                bucket[bucket_starts], np.int32(hash((chunk_id,)) % n_buckets)
            ),
            "chunk": np.full(len(bucket_starts) + 1, chunk_id),
            "postings": to_list_array(posting, offsets),
            "teams": to_list_array(group_id, offsets),
            "counts": to_list_array(doc_counts.astype(np.int16), offsets),
            "roster": pa.concat_arrays(
                [pa.nulls(len(bucket_starts), metadata.type), metadata]
            ),
        }
    )


def _assign_run_ids(postings: pa.Table) -> pa.Table:
    """Assign a bucket's shared shingles to runs. Chunk metadata (`roster`) is passed through."""
    posting, group_id, doc_counts = flatten_list_columns(
        postings, "postings", "teams", "counts"
    )
    shingle = posting >> 16
    first_doc = posting.astype(np.int16)
    order = np.argsort(shingle)
    is_shared = doc_counts[order] > 1
    duplicate_idx = np.flatnonzero(np.diff(shingle[order]) == 0)
    is_shared[duplicate_idx] = is_shared[duplicate_idx + 1] = True
    order = order[is_shared]
    input_row = (
        np.searchsorted(
            offsets_from_lengths(value_lengths(postings["postings"])), order, "right"
        )
        - 1
    )
    first_doc = first_doc[order]
    group_id = group_id[order]
    doc_row_id = postings["chunk"].to_numpy()[input_row] + first_doc

    starts = run_starts(shingle[order])
    shingle_idx, _ = expand_run_lengths(np.diff(starts, append=len(order)))
    frequency = np.add.reduceat(doc_counts[order].astype(np.int64), starts)[shingle_idx]
    group_hash = _splitmix64(_splitmix64(doc_row_id) + group_id.astype(np.uint64))
    signature = np.add.reduceat(group_hash, starts).view(np.int64)[shingle_idx]
    owner = np.minimum.reduceat(doc_row_id, starts)[shingle_idx]

    order = np.lexsort((signature, input_row))
    starts = run_starts(input_row[order], signature[order])
    weight = np.diff(starts, append=len(order)).astype(np.int32)
    unique_idx = order[starts]
    lengths = np.bincount(input_row[unique_idx], minlength=len(postings))
    offsets = offsets_from_lengths(lengths)
    assignments = {
        "chunk": postings["chunk"],
        "firsts": to_list_array(first_doc[unique_idx], offsets),
        "teams": to_list_array(group_id[unique_idx], offsets),
        "frequencies": to_list_array(frequency[unique_idx], offsets),
        "signatures": to_list_array(signature[unique_idx], offsets),
        "owners": to_list_array(owner[unique_idx], offsets),
        "weights": to_list_array(weight, offsets),
        "roster": postings["roster"],
    }
    return pa.table(assignments).filter(
        pc.or_(pa.array(lengths > 0), postings["roster"].is_valid())
    )


def _assemble_profiles(assignments: pa.Table, threshold: Fraction) -> pa.Table:
    """Build the document profiles for one chunk from its run assignments."""
    metadata = assignments["roster"].drop_null()[0]
    doc_ids = metadata["doc_ids"].values
    doc_groups = metadata["teams"].values
    sizes = metadata["sizes"].values.to_numpy()
    first_doc, group_id, frequency, signature, owner, weight = flatten_list_columns(
        assignments, "firsts", "teams", "frequencies", "signatures", "owners", "weights"
    )
    order = np.lexsort((signature, frequency))
    starts = run_starts(frequency[order], signature[order])
    weight = np.add.reduceat(weight[order].astype(np.int64), starts)
    unique_idx = order[starts]

    singletons = to_list_array(
        np.arange(len(sizes), dtype=np.int16), np.arange(len(sizes) + 1)
    )
    all_groups = pa.concat_arrays([singletons, doc_groups.cast(singletons.type)])
    members = all_groups.take(
        np.where(
            group_id[unique_idx] > 0,
            len(sizes) + group_id[unique_idx] - 1,
            first_doc[unique_idx],
        )
    )
    doc_idx = members.flatten().to_numpy()
    run_idx = expand_run_lengths(value_lengths(members))[0][
        np.argsort(doc_idx, kind="stable")
    ]
    run_counts = np.bincount(doc_idx, minlength=len(sizes))
    run_offsets = offsets_from_lengths(run_counts)
    cum_weights = offsets_from_lengths(weight[run_idx])
    signatures = signature[unique_idx[run_idx]]
    runs = to_struct_array(
        frequency=frequency[unique_idx[run_idx]],
        signature=signatures,
        owner=owner[unique_idx[run_idx]],
        remaining=np.repeat(cum_weights[run_offsets[1:]], run_counts)
        - cum_weights[:-1],
    )

    meets_threshold = (
        np.diff(cum_weights[run_offsets]) * threshold.denominator
        >= sizes * threshold.numerator
    )
    profiles = [None] * len(sizes)
    first_doc_by_profile = {}
    for i in np.flatnonzero(
        meets_threshold & (sizes > 0) & np.asarray(doc_ids.is_valid())
    ):
        digest_input = np.append(
            signatures[run_offsets[i] : run_offsets[i + 1]], sizes[i]
        )
        profiles[i] = xxh3_128_digest(digest_input.tobytes())
        first_doc_by_profile.setdefault(profiles[i], i)
    indices = np.arange(len(sizes))
    representative_idx = pa.array(
        indices, mask=~np.isin(indices, list(first_doc_by_profile.values()))
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "profile": pa.array(profiles, pa.binary()),
            "runs": to_list_array(runs, run_offsets).take(representative_idx),
        }
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
