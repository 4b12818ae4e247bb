"""Trailing window sums that scale linearly and stay parallel even for skewed keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paysentry.functions.fields import salt
from paysentry.functions.numbers import floor_div
from paysentry.functions.times import HOUR
from paysentry.session import few_rows, get_shuffle_partitions, small_task_rows

MAX_LISTED_KEYS = 1_000

# A task buffers its rows once per sort, and each window frame requires three sorts.
_TASK_ROWS = 125_000
_SAMPLES_PER_CROWD = 50


@dataclass(frozen=True)
class WindowFrame:
    """A trailing window of `seconds` with inclusive bounds, further partitioned by `within`."""

    seconds: int
    within: Sequence[str] = ()


def with_trailing_sums(
    rows: DataFrame,
    key: str,
    row_id: str,
    measures: Mapping[str, Column],
    frames: Mapping[str, WindowFrame],
    row_count: int | None = None,
) -> DataFrame:
    """Add one struct column per window frame with the trailing sum of each measure by key.

    Frames use `event_time` in whole seconds. Null keys are grouped together, and rows with a null
    timestamp form a separate frame. Measures must not be null. Pass `row_count` to skip a count.

    Rows are partitioned by key and time block, and all frames share a single shuffle whose
    partition count scales with the row count. A key that is skewed in any block is pre-aggregated
    per second, which bounds the rows per block by the block's duration. Its sums are then joined
    back with a salted join, so that even a single hot second is spread across tasks.
    """
    overlap = max(frame.seconds for frame in frames.values())
    block_seconds = 2 * max(overlap, HOUR)
    row_count = rows.count() if row_count is None else row_count
    num_tasks = ceil(row_count * (block_seconds + overlap) / block_seconds / _TASK_ROWS)
    measures_df = rows.withColumns(
        {"_second": F.unix_seconds("event_time"), **measures}
    )
    columns = [*rows.columns, *frames]

    def with_sums(
        df: DataFrame, keys: Sequence[str], frame_specs: Mapping[str, WindowFrame]
    ) -> DataFrame:
        blocks = _repartition_at_least(
            _partition_by_time_block(df, keys, block_seconds, overlap),
            "_digest",
            num_tasks,
        )
        return _with_sums(blocks, key, list(measures), frame_specs)

    is_skewed = _detect_skewed_keys(measures_df, key, block_seconds, row_count)
    if is_skewed is None:
        return with_sums(measures_df, [key], frames).select(*columns)

    # Pre-aggregate separately for each set of `within` columns. Otherwise, one frame's grouping
    # columns would fragment the per-second aggregates of the others.
    skewed_result = skewed_rows = measures_df.filter(is_skewed).withColumn(
        "_salt", salt(row_id)
    )
    for within in dict.fromkeys(tuple(frame.within) for frame in frames.values()):
        frame_group = {
            name: frame
            for name, frame in frames.items()
            if tuple(frame.within) == within
        }
        per_second = skewed_rows.groupBy(key, *within, "_second").agg(
            F.collect_set("_salt").alias("_salts"),
            *(F.sum(name).alias(name) for name in measures),
        )
        sums = with_sums(per_second, [key, *within], frame_group).withColumn(
            "_salt", F.explode("_salts")
        )
        join_key = F.struct(key, *within, "_second", "_salt").alias("_cell")
        sums = _repartition_at_least(
            sums.select(join_key, *frame_group), "_cell", num_tasks
        )
        skewed_result = (
            _repartition_at_least(
                skewed_result.select("*", join_key), "_cell", num_tasks
            )
            .join(sums, "_cell")
            .drop("_cell")
        )
    non_skewed_result = with_sums(measures_df.filter(~is_skewed), [key], frames)
    return non_skewed_result.select(*columns).union(skewed_result.select(*columns))


def _repartition_at_least(rows: DataFrame, by: str, min_partitions: int) -> DataFrame:
    """Repartition into at least `min_partitions`, or let Spark choose if one partition is enough.

    Spark sizes partitions by compressed bytes, which is a poor estimate of sort memory usage.
    """
    if min_partitions <= 1:
        return rows.repartition(by)
    return rows.repartition(
        max(min_partitions, rows.sparkSession.sparkContext.defaultParallelism), by
    )


def _detect_skewed_keys(
    rows: DataFrame, key: str, block_seconds: int, row_count: int
) -> Column | None:
    """Return a predicate for keys over the per-task row limit in any block, or `None` if none are.

    Skew is estimated from a sample. If there are too many skewed keys to collect, all keys are
    treated as skewed. This only selects the aggregation strategy and never changes the sums.
    """
    spark = rows.sparkSession
    quarter_partition_rows = row_count // (4 * get_shuffle_partitions(spark))
    skew_threshold = min(
        max(small_task_rows(spark), quarter_partition_rows), _TASK_ROWS
    )
    if row_count <= skew_threshold:
        return None
    fraction = min(1.0, _SAMPLES_PER_CROWD / skew_threshold)
    skewed_keys = (
        rows.sample(fraction, seed=0)
        .groupBy(
            F.xxhash64(key).alias("digest"), floor_div(F.col("_second"), block_seconds)
        )
        .count()
        .filter(F.col("count") > skew_threshold * fraction)
        .select("digest")
        .distinct()
    )
    collected_keys = few_rows(skewed_keys, MAX_LISTED_KEYS)
    if collected_keys is None:
        return F.lit(True)
    return (
        F.xxhash64(key).isin([row.digest for row in collected_keys])
        if collected_keys
        else None
    )


def _partition_by_time_block(
    rows: DataFrame, keys: Sequence[str], block_seconds: int, overlap: int
) -> DataFrame:
    """Assign rows to time blocks, copying each block's last `overlap` seconds into the next.

    Sorting by a hash first lets Spark compare numbers instead of ids that share a common prefix.
    """
    second = F.col("_second")
    in_overlap = F.pmod(second, F.lit(block_seconds)) >= block_seconds - overlap
    block_offsets = F.when(in_overlap, F.lit([0, 1])).otherwise(F.lit([0]))
    block_index = floor_div(second, block_seconds) + F.col("_lent")
    return (
        rows.withColumn("_lent", F.explode(block_offsets))
        .withColumns({"_block": block_index, "_order": F.coalesce(second, F.lit(0))})
        .withColumn("_digest", F.xxhash64(*keys, "_block"))
    )


def _with_sums(
    blocks: DataFrame,
    key: str,
    measures: Sequence[str],
    frames: Mapping[str, WindowFrame],
) -> DataFrame:
    """Sum each window frame using only the rows inside it, with constant work per row.

    Time is split into frame-length buckets (`_stride`), so each frame is a prefix of one bucket
    (`_head`) plus a suffix of the previous one (`_tail`). Both are running sums, so no subtraction
    is needed.
    """
    sort_key = F.col("_order")

    def running_sums(window: WindowSpec) -> Column:
        return F.struct(*(F.sum(name).over(window).alias(name) for name in measures))

    for name, frame in frames.items():
        partition_cols = ["_digest", key, "_block", *frame.within]
        bucket_window = Window.partitionBy(*partition_cols, "_stride")
        desc_window = Window.partitionBy(*partition_cols).orderBy(sort_key.desc())
        frame_start_window = desc_window.rangeBetween(
            Window.unboundedPreceding, frame.seconds
        )
        earliest = F.last(F.struct("_stride", "_tail")).over(frame_start_window)
        suffix_sums = F.when(
            F.col("_earliest._stride") < F.col("_stride"), F.col("_earliest._tail")
        )
        totals = (
            (F.col("_head")[n] + F.coalesce(suffix_sums[n], F.lit(0))).alias(n)
            for n in measures
        )
        blocks = (
            blocks.withColumn("_stride", floor_div(sort_key, frame.seconds + 1))
            .withColumn("_head", running_sums(bucket_window.orderBy(sort_key)))
            .withColumn("_tail", running_sums(bucket_window.orderBy(sort_key.desc())))
            .withColumn("_earliest", earliest)
            .withColumn(name, F.struct(*totals))
        )
    return blocks.filter(F.col("_lent") == 0)
