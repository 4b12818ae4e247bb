"""Near-duplicate detection: an exact Jaccard self-join on word shingles, using prefix trees.

Shingle sets are sorted in one global order (`shingle_runs`), and documents with the same profile
are collapsed before the search. That covers exact duplicates, and also near duplicates that differ
only in words unique to them. Two similar sets must share a run in their prefixes (prefix
filtering), so a set is sent only to the shards that own its prefix runs. Each shard indexes its
sets in a trie and probes it (`prefix_tree`). A skewed shard is split into blocks, and a task never
holds more than two blocks. Tasks return link counts and component roots instead of pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.numbers import sum_or_zero
from paysentry.llm.batches import (
    flatten_list_columns,
    value_lengths,
    offsets_from_lengths,
    run_starts,
    expand_run_lengths,
)
from paysentry.llm.components import connected_components, merge_labels
from paysentry.llm.prefix_tree import PrefixTree
from paysentry.llm.relations import hash_bucket, temp_column_name, join_lookup
from paysentry.llm.shingle_runs import bucket_count, build_shingle_profiles
from paysentry.session import truncate_lineage, get_shuffle_partitions

# Fixed overhead that each set adds to a block's load, measured in runs.
_SET_LOAD = 100
_SMALL_BLOCK_LOAD = 16_000
# Up to this many blocks, searching all block pairs costs no more than finding components first.
_FEW_BLOCKS = 4
_RUN_FIELDS = ("frequency", "signature", "owner", "remaining")
_FOUND = "profile binary, node long, root long, links long"


def group_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    block_load: int = 400_000,
    count_links: bool = True,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than `shingle_words`
    forms a single shingle. Shingles are compared by hash; nothing else is approximate.
    `block_load` limits the number of runs per block and does not affect the result.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `n_links` (the number of other rows directly linked to it). With
    `count_links=False` the groups are the same and `n_links` is omitted. The cost of a very large
    group of near duplicates is then linear in its size instead of quadratic.

    A text that is null or has no words has no shingles and no links. Texts are never truncated. The
    threshold is inclusive. Repeated rows count as duplicates of each other, and linked texts with
    the same id belong to one group. A row with a null id has no links and no group. Other columns
    are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be in (0, 1], and a shingle needs at least one word"
        )
    least = Fraction(threshold).limit_denominator(1_000_000)
    num_buckets = bucket_count(docs)
    doc_profiles = truncate_lineage(
        build_shingle_profiles(docs, shingle_words, least, num_buckets)
    )
    profiles = truncate_lineage(
        doc_profiles.filter(F.col("profile").isNotNull())
        .groupBy("profile", "n_shingles")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("members"),
            F.first("runs", ignorenulls=True).alias("runs"),
        )
    )
    sharded_profiles = _assign_shards(profiles, least, num_buckets)
    links = (_find_all_links if count_links else _find_spanning_links)(
        sharded_profiles, least, block_load
    )
    groups = truncate_lineage(_group_profiles(profiles, links, least))
    return join_lookup(doc_profiles.drop("runs"), groups, "profile", "doc_id").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        *[F.coalesce("n_links", F.lit(0)).alias("n_links")] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each `group_by_jaccard` group, with all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    groups = group_by_jaccard(docs, shingle_words, threshold, count_links=False)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    row_number_col = temp_column_name()
    return (
        docs.join(canonical_ids, "doc_id", "left_semi")
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy("doc_id").orderBy("text")),
        )
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
        .unionByName(docs.filter(F.col("doc_id").isNull()))
    )


def _assign_shards(profiles: DataFrame, least: Fraction, num_shards: int) -> DataFrame:
    """Explode each profile into one row per `shard` that owns one of its prefix runs."""
    runs = F.col("runs")
    cross_profile_runs = F.filter(runs, lambda run: run["frequency"] > F.col("members"))
    sharded_runs = F.transform(
        cross_profile_runs,
        lambda run: run.withField("owner", hash_bucket(run["owner"], num_shards)),
    )
    prefix_runs = F.filter(
        runs, lambda run: _meets_threshold(run["remaining"], F.col("n_shingles"), least)
    )
    return profiles.withColumns(
        {"runs": sharded_runs, "settled": F.lit(False)}
    ).withColumn("shard", F.explode(F.array_distinct(prefix_runs["owner"])))


def _assign_blocks(placed: DataFrame, block_load: int) -> DataFrame:
    """Assign each row a `block`, numbering a shard's `open` blocks before its `closed` ones.

    Closed blocks hold the `settled` rows, which are already known to be in the same component.
    The block size is reduced when `block_load` would far exceed the average load per task.
    """
    is_settled = F.col("settled")
    load = F.size("runs") + _SET_LOAD
    shard_loads = truncate_lineage(
        placed.groupBy("shard").agg(
            sum_or_zero(load, ~is_settled).alias("open"),
            sum_or_zero(load, is_settled).alias("closed"),
        )
    )
    (total_load,) = shard_loads.agg(
        sum_or_zero(F.col("open") + F.col("closed"))
    ).first()
    block_size = min(
        block_load,
        max(
            _SMALL_BLOCK_LOAD,
            2 * total_load / get_shuffle_partitions(placed.sparkSession),
        ),
    )
    block_counts = shard_loads.withColumns(
        {kind: F.ceil(F.col(kind) / block_size) for kind in ("open", "closed")}
    )
    block = F.when(is_settled, F.col("open") + hash_bucket("profile", F.col("closed")))
    block = block.otherwise(hash_bucket("profile", F.col("open")))
    return join_lookup(placed, block_counts, "shard", "profile").withColumn(
        "block", block
    )


def _find_all_links(placed: DataFrame, least: Fraction, block_load: int) -> DataFrame:
    """Search every block pair within a shard that includes at least one open block."""
    blocks = _assign_blocks(placed, block_load).filter(F.col("open") > 0)
    num_partners = F.col("open") + F.when(F.col("settled"), 0).otherwise(
        F.col("closed")
    )
    return _search_blocks(blocks, F.sequence(F.lit(0), num_partners - 1), least)


def _find_spanning_links(
    placed: DataFrame, least: Fraction, block_load: int
) -> DataFrame:
    """Find enough links to recover every connected component.

    A first pass over adjacent blocks already connects most of a very large component. Rows in each
    shard's largest component are then marked `settled` and compared only with its remaining rows.
    """
    shard_loads = placed.groupBy("shard").agg(
        F.sum(F.size("runs") + _SET_LOAD).alias("load")
    )
    if shard_loads.filter(F.col("load") > _FEW_BLOCKS * block_load).isEmpty():
        return _find_all_links(placed, least, block_load)
    block = F.col("block")
    last_block = F.col("open") - 1
    adjacent_blocks = F.sequence(
        F.greatest(block - 1, F.lit(0)), F.least(block + 1, last_block)
    )
    adjacent_links = _search_blocks(
        _assign_blocks(placed, block_load), adjacent_blocks, least
    )
    components = connected_components(adjacent_links.select("node", "root"))
    labelled = truncate_lineage(placed.join(components, "node", "left"))
    largest_components = (
        labelled.groupBy("shard", "component")
        .agg(F.count("component").alias("size"))
        .groupBy("shard")
        .agg(F.max_by("component", "size").alias("largest"))
    )
    flagged = join_lookup(
        labelled, truncate_lineage(largest_components), "shard", "profile"
    ).withColumn(
        "settled", F.coalesce(F.col("component") == F.col("largest"), F.lit(False))
    )
    return adjacent_links.union(_find_all_links(flagged, least, block_load))


def _search_blocks(blocks: DataFrame, partners: Column, least: Fraction) -> DataFrame:
    """Replicate each row once per partner block and return the links found in each block pair."""
    sets = blocks.withColumn("partner", F.explode(partners)).select(
        *("shard", "block", "profile", "node", "members", "n_shingles"),
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        # Shuffle one array per field: near duplicates then repeat long spans, which compress well.
        *(F.col("runs")[field].alias(field) for field in _RUN_FIELDS),
    )
    block_pairs = sets.groupBy("shard", "low", "high")
    return truncate_lineage(
        block_pairs.applyInArrow(lambda pair: _search_block_pair(pair, least), _FOUND)
    )


def _search_block_pair(sets: pa.Table, least: Fraction) -> pa.Table:
    """Index the low block in a trie and probe it with the high block, which may be the same one."""
    sets = sets.sort_by("node")
    shard, low, high = (sets[name][0].as_py() for name in ("shard", "low", "high"))
    node, members, block = (
        sets[name].to_numpy() for name in ("node", "members", "block")
    )
    offsets = offsets_from_lengths(value_lengths(sets["signature"]))
    frequency, signature, owner, remaining = flatten_list_columns(sets, *_RUN_FIELDS)
    next_remaining = np.append(remaining[1:], 0)
    next_remaining[offsets[1:] - 1] = 0

    order = np.lexsort((signature, frequency))
    starts = run_starts(frequency[order], signature[order])
    rank = np.empty(len(order), np.int64)
    rank[order], _ = expand_run_lengths(np.diff(starts, append=len(order)))
    tree = PrefixTree(
        np.split(rank, offsets[1:-1]),
        sizes=sets["n_shingles"].to_numpy(),
        weights=(remaining - next_remaining)[order[starts]],
        stored=np.flatnonzero(block == low),
    )

    link_counts = np.zeros(len(sets), np.int64)
    labels = np.arange(len(sets))
    owned_by_shard = owner[order[starts]] == shard
    for set_id, matches in tree.matches(
        np.flatnonzero(block == high), least, owned_by_shard
    ):
        neighbours = matches[matches > set_id] if low == high else matches
        link_counts[set_id] += members[neighbours].sum()
        link_counts[neighbours] += members[set_id]
        merge_labels(labels, neighbours, np.full(len(neighbours), set_id))
    columns = {
        "profile": sets["profile"],
        "node": node,
        "root": node[labels],
        "links": link_counts,
    }
    return pa.table(columns).filter(link_counts > 0)


def _group_profiles(
    profiles: DataFrame, links: DataFrame, least: Fraction
) -> DataFrame:
    """Return the `component_id` and per-document `n_links` of each profile that has a link."""
    num_shared = F.col("runs")[0]["remaining"]
    members_linked = _meets_threshold(
        num_shared, 2 * F.col("n_shingles") - num_shared, least
    )
    intra_profile_links = (
        F.when(members_linked, F.col("members") - 1).otherwise(0).alias("links")
    )
    return (
        profiles.select("profile", "node", intra_profile_links)
        .unionByName(links.drop("root"))
        .groupBy("profile", "node")
        .agg(F.sum("links").alias("n_links"))
        .filter(F.col("n_links") > 0)
        .join(connected_components(links.select("node", "root")), "node", "left")
        .select(
            "profile", F.coalesce("component", "node").alias("component_id"), "n_links"
        )
    )


def _meets_threshold(overlap: Column, total: Column, least: Fraction) -> Column:
    return overlap * least.denominator >= total * least.numerator
