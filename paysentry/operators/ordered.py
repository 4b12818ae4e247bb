"""Scalable ranking and running aggregates.

A standard window processes each group in a single task. This module range-partitions the rows into
evenly sized slices, processes each in its own task, and exchanges only one aggregate per slice.
"""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from paysentry.functions.fields import all_of
from paysentry.functions.literals import typed_literal
from paysentry.functions.numbers import indicator
from paysentry.session import get_shuffle_partitions, small_task_rows

SLICE = "_slice"

_MAX_SLICES = 20_000
_MAX_SLICE_ROWS = 20_000_000
_SAMPLES_PER_SLICE = 40


def top_n(rows: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first `n` rows by `order_by`, with a 1-based rank in a leading `place` column.

    Each task computes a local top `n`, so only those rows are merged.
    """
    rank = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(n).select(rank.alias("place"), "*")


def latest(rows: DataFrame, n: int, sort_col: str, *tie_breakers: str) -> DataFrame:
    """Return the `top_n` rows by descending `sort_col`, which must not contain nulls.

    Intended for tables that are expensive to scan. The cutoff is computed from `sort_col` alone and
    pushed down as a filter, so the other columns are read only from row groups that can match.
    """
    cutoff = (
        rows.select(sort_col)
        .orderBy(F.desc(sort_col))
        .limit(n)
        .agg(F.min(sort_col))
        .scalar()
    )
    return top_n(
        rows.filter(F.col(sort_col) >= cutoff), n, [F.desc(sort_col), *tie_breakers]
    )


class Slices:
    """Range partitioning of rows into `per_task` evenly sized slices per task.

    Sort keys are ascending and may be numbers, strings or timestamps. Boundaries come from a sample
    of fixed size per slice and affect only load balancing, never results. They are stored as
    literals, so a retried task sees the same ones. The input is scanned several times; checkpoint
    it first if it is expensive to compute.

    Attributes:
        key: The sort key, as a struct. Timestamps are represented as epoch microseconds, which
            convert to literals exactly in any time zone.
        cuts: The inclusive lower bound of each slice after slice 0.
        has_hot_key: Whether a single key has enough rows to skew its slice.
        rows: The input rows, with their slice ID in the `SLICE` column.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        per_task: int = 1,
        row_count: int | None = None,
    ):
        columns = [
            F.col(column) if isinstance(column, str) else column for column in order_by
        ]
        key_cols = [
            (
                F.unix_micros(column)
                if isinstance(field.dataType, TimestampType)
                else column
            )
            for column, field in zip(columns, rows.select(*columns).schema, strict=True)
        ]
        self.key = F.struct(
            *(column.alias(f"key{i}") for i, column in enumerate(key_cols))
        )
        keys = rows.select(self.key.alias("key")).select("key.*")
        row_count = keys.count() if row_count is None else row_count
        quantiles = _sample_quantiles(keys, per_task, row_count)
        self.cuts = list(dict.fromkeys(quantiles))
        self.has_hot_key = len(self.cuts) < len(quantiles)
        self._key_list = ArrayType(keys.schema)
        self.rows = self._with_slice(rows)

    def first_key(self, slice_id: Column) -> Column:
        """Return a slice's lower bound, or null for slice 0 and out-of-range IDs."""
        return self._pick(self.cuts, slice_id - 1)

    def one_per_task(self, rows: DataFrame) -> DataFrame:
        """Repartition with `SLICE` as the partition ID, since hashed slice IDs could collide."""
        return rows.repartitionById(len(self.cuts) + 1, F.col(SLICE))

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Assign slice IDs by binary search over the boundaries, with one projection per ID bit.

        The final `explode` prevents Spark from inlining these projections into downstream filters.
        """
        slice_id = F.col(SLICE)
        rows = rows.withColumn(SLICE, F.lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoint = self._pick(self.cuts[2**bit - 1 :: 2 ** (bit + 1)], slice_id)
            rows = rows.withColumn(
                SLICE, 2 * slice_id + indicator(self.key >= midpoint)
            )
        return rows.withColumn(SLICE, F.explode(F.array(slice_id)))

    def _pick(self, keys: Sequence[Row], index: Column) -> Column:
        return F.get(
            typed_literal([key.asDict() for key in keys], self._key_list), index
        )


def with_running_aggregates(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, up to and including the current row.

    The order is ascending, with nulls first. `order_by` should end with a unique column, because
    tied rows have no deterministic order and can't be split across slices. Pass `row_count`, if
    known, to avoid a count.
    """
    aggs = {
        name: (F.sum, value, _null_safe_add) for name, value in (sums or {}).items()
    }
    aggs |= {name: (F.max, value, F.greatest) for name, value in (maxima or {}).items()}
    slices = Slices(rows, [*partition_by, *order_by], row_count=row_count)
    running_window = (
        Window.partitionBy(*partition_by, SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_aggs = slices.one_per_task(slices.rows).withColumns(
        {
            name: agg_fn(value).over(running_window)
            for name, (agg_fn, value, _) in aggs.items()
        }
    )
    if not slices.cuts:
        return partial_aggs.drop(SLICE)

    # Only a slice's last group can continue into the next slice, so the broadcast holds at most
    # one carry-over row per boundary.
    next_boundary = slices.first_key(F.col(SLICE) + 1)
    group_keys = (f"key{i}" for i in range(len(partition_by)))
    spans_boundary = all_of(
        slices.key[key].eqNullSafe(next_boundary[key]) for key in group_keys
    )
    carry_window = Window.partitionBy(*partition_by).orderBy(SLICE)
    carry_cols = (
        agg_fn(name).over(carry_window).alias(name)
        for name, (agg_fn, *_) in aggs.items()
    )
    carryovers = (
        slices.rows.filter(spans_boundary & next_boundary.isNotNull())
        .groupBy((F.col(SLICE) + 1).alias(SLICE), *partition_by)
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value, _) in aggs.items()))
        .select(F.struct(SLICE, *partition_by, *carry_cols).alias("_carry"))
    )
    carry = F.col("_carry")
    join_condition = all_of(
        F.col(key).eqNullSafe(carry[key]) for key in [SLICE, *partition_by]
    )
    return (
        partial_aggs.join(F.broadcast(carryovers), join_condition, "left")
        .withColumns(
            {
                name: merge(F.col(name), carry[name])
                for name, (*_, merge) in aggs.items()
            }
        )
        .drop(SLICE, "_carry")
    )


def with_row_number(
    rows: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending order."""
    return with_running_aggregates(rows, order_by, partition_by, sums={name: F.lit(1)})


def _sample_quantiles(keys: DataFrame, per_task: int, row_count: int) -> list[Row]:
    spark = keys.sparkSession
    num_tasks = min(
        get_shuffle_partitions(spark), ceil(row_count / small_task_rows(spark))
    )
    if num_tasks <= 1:
        return []
    num_slices = min(
        max(num_tasks * per_task, ceil(row_count / _MAX_SLICE_ROWS)), _MAX_SLICES
    )
    sample = keys.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
    ).collect()
    sample.sort(key=lambda key: [(value is not None, value) for value in key])
    return [sample[len(sample) * i // num_slices] for i in range(1, num_slices)]


def _null_safe_add(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls as SQL `sum` does."""
    return F.coalesce(left + right, left, right)
