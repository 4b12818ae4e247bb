"""Near-duplicate embedding detection using an exact, tiled cosine self-join on principal axes.

Identical vectors are deduplicated before the search. The leading axes partition the unit sphere
into cells, and oversized cells are split into blocks. Each vector is compared only with blocks in
cells within its search radius, with one task per block pair (`cosine_tiles`). Tasks return link
counts and component roots rather than pairs. If variance is spread evenly across many axes, nearly
all cells fall within the radius and the cost is quadratic in the number of distinct vectors.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import reduce
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from paysentry.llm.batches import (
    CHUNK_BYTES,
    offsets_from_lengths,
    cache_per_worker,
    expand_run_lengths,
)
from paysentry.llm.components import connected_components, merge_labels
from paysentry.llm.cosine_tiles import BOUND_SLACK, CosineTiles, l2_normalize
from paysentry.llm.relations import join_lookup
from paysentry.session import truncate_lineage, get_shuffle_partitions

_MAX_AXES = 128
_SAMPLES_PER_CELL = 64
# Blocks with fewer vectors than this are not worth splitting for extra parallelism.
_SMALL_BLOCK_ROWS = 4096
_MATCHES_SCHEMA = "digest binary, node long, root long, links long"


def group_similar_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    block_values: int = 1 << 21,
    sample_values: int = 1 << 20,
) -> DataFrame:
    """Group rows whose `embedding` cosine similarity, in float64, is at least `threshold`.

    Each block holds about `block_values` scalar values. Axes and cells are fitted on a sample of up
    to roughly `sample_values` scalar values. Both settings affect only performance, not which links
    are found.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows directly linked to
    it), `component_id` (the smallest id in its connected component, including its own) and `kept`.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. The threshold is inclusive. Repeated rows
    count as duplicates of each other, and linked vectors that share an id fall in the same group.
    Rows with a null id have no links or group and are kept. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    is_float32 = (
        getattr(vectors_df.schema["embedding"].dataType, "elementType", None)
        == FloatType()
    )
    vector = F.col("embedding").cast(
        ArrayType(FloatType()) if is_float32 else "array<double>"
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall(vector, lambda value: F.abs(value) < float("inf"))
        & F.exists(vector, lambda value: value != 0)
    )
    digest_parts = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), vector)), 16, "0") for seed in (0, 1)
    )
    hashed_df = vectors_df.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.unhex(F.concat(*digest_parts))).alias("digest"),
        vector.alias("vector"),
    )
    distinct_df = truncate_lineage(
        hashed_df.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("members"),
            F.first("vector").alias("vector"),
        )
    )
    node = F.col("node")
    vector_size = F.size("vector")
    matches = [
        distinct_df.select(
            "digest", node, node.alias("root"), F.expr("members - 1 AS links")
        )
    ]
    for dimensions, count in (
        distinct_df.groupBy(vector_size).count().filter("count > 1").collect()
    ):
        same_size_df = distinct_df.filter(vector_size == dimensions)
        tree = _fit_partition_tree(
            same_size_df, count, block_values / dimensions, sample_values / dimensions
        )
        matches.append(_find_similar_vectors(same_size_df, tree, threshold))
    matches = truncate_lineage(
        reduce(DataFrame.unionByName, matches).filter(F.col("links") > 0)
    )

    groups_df = truncate_lineage(
        matches.groupBy("digest", "node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(matches.select("node", "root")), "node", "left")
    )
    component = F.coalesce("component", "node", "vec_id")
    return join_lookup(hashed_df.drop("vector"), groups_df, "digest", "vec_id").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _PartitionTree:
    """A k-d tree over principal axes, where level k splits every cell in two along axis k."""

    axes: np.ndarray
    cuts: list[np.ndarray]
    blocks_in_cell: np.ndarray

    def cells_within(
        self, vectors: np.ndarray, radius: float
    ) -> tuple[np.ndarray, ...]:
        """Return (row, cell, is_own_cell) arrays for all cells within `radius` of each vector."""
        projected = l2_normalize(vectors) @ self.axes[:, : len(self.cuts)]
        row = np.arange(len(vectors))
        cell = np.zeros_like(row)
        distance_sq = np.zeros(len(row))
        is_own_cell = np.ones(len(row), bool)
        for level, splits in enumerate(self.cuts):
            margin = projected[row, level] - splits[cell]
            near_child = 2 * cell + (margin > 0)
            far_indices = np.flatnonzero(distance_sq + margin**2 <= radius**2)
            row = np.append(row, row[far_indices])
            cell = np.append(near_child, near_child[far_indices] ^ 1)
            distance_sq = np.append(distance_sq, (distance_sq + margin**2)[far_indices])
            is_own_cell = np.append(is_own_cell, np.zeros(len(far_indices), bool))
        return row, cell, is_own_cell


def _fit_partition_tree(
    vectors_df: DataFrame, row_count: int, block_rows: float, sample_rows: float
) -> _PartitionTree:
    sample_df = vectors_df.filter(
        F.pmod(F.xxhash64("digest"), F.lit(row_count)) < max(sample_rows, 64)
    )
    sample = l2_normalize(_to_matrix(sample_df.select("vector").toArrow()["vector"]))
    axes = (
        np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)
        .Vh[:_MAX_AXES]
        .T
    )
    cells_for_parallelism = min(
        sqrt(get_shuffle_partitions(vectors_df.sparkSession)),
        row_count / _SMALL_BLOCK_ROWS,
    )
    target_cells = min(
        max(row_count / block_rows, cells_for_parallelism),
        len(sample) / _SAMPLES_PER_CELL,
    )
    splits, cell = [], np.zeros(len(sample), np.int64)
    for level, coords in enumerate(
        (sample @ axes).T[: ceil(log2(max(1, target_cells)))]
    ):
        coords_by_cell = (coords[cell == cell_id] for cell_id in range(2**level))
        # Offset the split from the median so no vector sits on it, where rounding could flip its side.
        splits.append(
            np.array(
                [
                    np.median(values) + 1e-9 if len(values) else 0.0
                    for values in coords_by_cell
                ]
            )
        )
        cell = 2 * cell + (coords > splits[-1][cell])
    estimated_rows = (
        np.bincount(cell, minlength=2 ** len(splits)) * row_count / len(sample)
    )
    return _PartitionTree(
        axes,
        splits,
        np.ceil(estimated_rows / max(1, block_rows)).clip(1).astype(np.int64),
    )


def _find_similar_vectors(
    vectors_df: DataFrame, tree: _PartitionTree, threshold: float
) -> DataFrame:
    get_tree = cache_per_worker(vectors_df.sparkSession, _PartitionTree, *astuple(tree))
    radius = sqrt(2 - 2 * threshold + BOUND_SLACK)
    salted_df = vectors_df.withColumn("salt", F.xxhash64("digest", "node"))
    routed_schema = salted_df.withColumns(
        dict.fromkeys(["block", "low", "high"], F.col("salt"))
    ).schema
    return (
        salted_df.mapInArrow(
            lambda batches: _route_to_block_pairs(batches, get_tree(), radius),
            routed_schema,
        )
        .groupBy("low", "high")
        .applyInArrow(
            lambda block_pair: _search_block_pair(block_pair, get_tree, threshold),
            _MATCHES_SCHEMA,
        )
    )


def _route_to_block_pairs(
    batches: Iterator[pa.RecordBatch], tree: _PartitionTree, radius: float
) -> Iterator[pa.RecordBatch]:
    """Replicate each vector to every (`low`, `high`) pair of its `block` and one within `radius`."""
    block_offsets = offsets_from_lengths(tree.blocks_in_cell)
    chunk_rows = max(1, CHUNK_BYTES // (len(tree.axes) * block_offsets[-1]))
    for batch in batches:
        for start in range(0, len(batch), chunk_rows):
            chunk = batch.slice(start, chunk_rows)
            row, cell, is_own_cell = tree.cells_within(
                _to_matrix(chunk["vector"]), radius
            )
            shard = chunk["salt"].to_numpy() % tree.blocks_in_cell[cell[is_own_cell]]
            candidate_idx, candidate_shard = expand_run_lengths(
                tree.blocks_in_cell[cell]
            )
            block = (block_offsets[cell[is_own_cell]] + shard)[row[candidate_idx]]
            candidate_block = block_offsets[cell[candidate_idx]] + candidate_shard
            yield (
                chunk.take(row[candidate_idx])
                .append_column("block", pa.array(block))
                .append_column("low", pa.array(np.minimum(block, candidate_block)))
                .append_column("high", pa.array(np.maximum(block, candidate_block)))
            )


def _search_block_pair(
    block_pair: pa.Table, get_tree: Callable[[], _PartitionTree], threshold: float
) -> pa.Table:
    block_pair = block_pair.sort_by("node")
    low = block_pair["low"][0].as_py()
    high = block_pair["high"][0].as_py()
    node, member_counts, block = (
        block_pair[name].to_numpy() for name in ("node", "members", "block")
    )
    tiles = CosineTiles(_to_matrix(block_pair["vector"]), get_tree().axes)
    high_indices = None if low == high else np.flatnonzero(block == high)
    link_counts = np.zeros(len(block_pair), np.int64)
    labels = np.arange(len(block_pair))
    for a, b in tiles.links(np.flatnonzero(block == low), high_indices, threshold):
        np.add.at(link_counts, a, member_counts[b])
        np.add.at(link_counts, b, member_counts[a])
        merge_labels(labels, a, b)
    matches = {
        "digest": block_pair["digest"],
        "node": node,
        "root": node[labels],
        "links": link_counts,
    }
    return pa.table(matches).filter(link_counts > 0)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
