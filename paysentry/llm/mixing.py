"""Curriculum-based data mixing, with source weights that change over the course of training.

A source's *schedule* is its weight at evenly spaced knots from the start of training to the end,
linearly interpolated. Its full integral determines the source's token target, and its integral up
to a given time is the cumulative demand for the source's tokens. A source's documents follow the
same shuffled order in every epoch. Each is scheduled when the demand reaches its midpoint, and its
position is the total demand across all sources at that time. Only DataFrame functions are used.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.literals import typed_literal
from paysentry.llm.relations import temp_column_name, with_struct_fields
from paysentry.llm.texts import sanitize_text, split_words
from paysentry.operators.ordered import with_row_number, with_running_aggregates
from paysentry.session import truncate_lineage, get_shuffle_partitions

_BUCKETS_PER_TASK = 8


def word_count() -> Column:
    """Count the words in `text`. This is the default document size."""
    return F.size(split_words(sanitize_text()))


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    sources = truncate_lineage(docs.select(F.col("source").cast("string")).distinct())
    ranked = with_row_number(
        sources, "rank", [F.isnull("source").cast("int"), "source"]
    )
    schedule_index = ((F.col("rank") - 1) % len(schedules)).cast("int")
    weights = typed_literal([*map(list, schedules)], "array<array<double>>")[
        schedule_index
    ]
    return ranked.select("source", weights.alias("weights"))


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2,
    size: Column | None = None,
) -> DataFrame:
    """Add each document's `size`, `source_size`, `target`, `taken` and training `positions`.

    `schedules` has one row per `source`, each with the same number of `weights` (at least two). The
    targets sum to `budget` times the corpus size, if enough data is available. Each is capped at
    `max_epochs` times its source's size, and any shortfall is redistributed to the other sources by
    weight. Documents are never split, so a source misses its target by at most half a document. The
    plan does not depend on row order or partitioning.

    A null source is treated as its own source. Sources without a schedule and null or empty
    documents are never selected. A very long document is selected in full or not at all. Rows with
    duplicate or null ids are separate documents; if both id and size tie, their order is
    unspecified. Existing columns with these five names are overwritten and all others are
    preserved. Empty input returns an empty result.
    """
    size = F.coalesce((word_count() if size is None else size).cast("long"), F.lit(0))
    bucket_bits = (
        _BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    # Bucket each source by hash range (`lot`), so even the largest is summed across many tasks.
    bucketed_docs = docs.select(
        F.struct("*").alias("row"),
        _source_key(),
        F.shiftright(F.xxhash64("doc_id"), 64 - bucket_bits).alias("lot"),
        F.struct(F.xxhash64("doc_id"), "doc_id").alias("turn"),
        size.alias("size"),
    )
    buckets = truncate_lineage(
        bucketed_docs.groupBy("source_key", "lot").agg(F.sum("size").alias("lot_size"))
    )
    source_sizes = buckets.groupBy("source_key").agg(
        F.sum("lot_size").alias("source_size")
    )
    schedules = truncate_lineage(
        schedules.select(_source_key(), F.col("weights").cast("array<double>"))
    )
    num_knots = _validate_knot_count(schedules)
    sources = truncate_lineage(
        _with_rates(source_sizes, schedules, num_knots, budget, max_epochs)
    )
    total_rates = sources.agg(
        *(F.sum(F.col("rates")[k]) for k in range(num_knots))
    ).first()

    source_window = Window.partitionBy("source_key").orderBy("lot")
    bucket_offset = F.sum("lot_size").over(source_window) - F.col("lot_size")
    bucket_window = Window.partitionBy("source_key", "lot").orderBy("turn", "size")
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    midpoint = (
        F.col("lot_start") + F.sum("size").over(running_window) - F.col("size") / 2
    )
    epoch_midpoints = F.array(
        *(
            F.col("middle") + epoch * F.col("source_size")
            for epoch in range(ceil(max_epochs))
        )
    )
    selected_midpoints = F.filter(
        epoch_midpoints, lambda demand: (demand < F.col("target")) & (F.col("size") > 0)
    )
    total_rate_cols = [F.lit(rate or 0.0) for rate in total_rates]
    selected_tokens = (F.size("positions") * F.col("size")).alias("taken")
    plan_col = temp_column_name()
    planned = (
        buckets.withColumn("lot_start", bucket_offset)
        .join(sources, "source_key")
        .join(bucketed_docs, ["source_key", "lot"])
        .withColumn("middle", midpoint)
        .withColumn(
            "positions",
            F.transform(
                selected_midpoints,
                lambda demand: _training_position(demand, total_rate_cols),
            ),
        )
        .select(
            "row.*",
            F.struct(
                "size", "source_size", "target", selected_tokens, "positions"
            ).alias(plan_col),
        )
    )
    return with_struct_fields(planned, F.col(plan_col)).drop(plan_col)


def order_for_training(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2,
    size: Column | None = None,
) -> DataFrame:
    """Return the documents unchanged, repeated and sorted according to `plan_curriculum`.

    The output is range-partitioned by position, so files written from it are in training order.
    Ties are broken by `doc_id`.
    """
    size = (word_count() if size is None else size).alias("size")
    wrapped = docs.select("doc_id", "source", size, F.struct("*").alias("document"))
    return (
        plan_curriculum(wrapped, schedules, budget, max_epochs, F.col("size"))
        .select(F.explode("positions").alias("position"), "doc_id", "document")
        .orderBy("position", "doc_id")
        .select("document.*")
    )


def _validate_knot_count(schedules: DataFrame) -> int:
    weights = F.col("weights")
    in_range = F.forall(weights, lambda weight: (weight >= 0) & (weight < float("inf")))
    num_valid = F.count_distinct(
        F.when(in_range & (F.size(weights) >= 2), F.col("source_key"))
    )
    min_knots, max_knots, all_valid = schedules.agg(
        F.min(F.size(weights)), F.max(F.size(weights)), num_valid == F.count("*")
    ).first()
    if min_knots != max_knots or not all_valid:
        raise ValueError(
            "each source takes one schedule of equally many weights, none negative"
        )
    return max_knots or 2


def _with_rates(
    source_sizes: DataFrame,
    schedules: DataFrame,
    num_knots: int,
    budget: float,
    max_epochs: float,
) -> DataFrame:
    """Add each source's `target` and its token `rates` at each knot, which integrate to the target.

    This is a water-filling allocation: sources reach their caps in order of cap / weight. Whichever
    sources are assumed to be capped, splitting the remaining budget by weight never overestimates
    the tokens per unit weight, so the largest candidate is the correct value.
    """
    weights = [F.coalesce(F.col("weights")[k], F.lit(0.0)) for k in range(num_knots)]
    weight, cap = F.col("weight"), F.col("cap")
    sources = truncate_lineage(
        source_sizes.join(schedules, "source_key", "left").withColumns(
            {
                "weight": _cumulative_integrals(weights)[-1],
                "cap": F.col("source_size") * float(max_epochs),
            }
        )
    )
    corpus_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    running_totals = with_running_aggregates(
        sources.filter(weight > 0),
        [cap / weight, F.col("source_key")[0]],
        sums={"caps": cap, "weights_so_far": weight},
    )
    remaining_tokens = budget * (corpus_size or 0) - (F.col("caps") - cap)
    remaining_weight = (
        F.greatest(F.lit(total_weight) - F.col("weights_so_far"), F.lit(0.0)) + weight
    )
    tokens_per_weight = (
        running_totals.agg(F.max(remaining_tokens / remaining_weight)).first()[0] or 0.0
    )
    scale = F.coalesce(F.try_divide("target", weight), F.lit(0.0))
    return sources.withColumn(
        "target", F.least(cap, weight * tokens_per_weight)
    ).select(
        "source_key",
        "source_size",
        "target",
        F.array(*(w * scale for w in weights)).alias("rates"),
    )


def _training_position(demand: Column, total_rate_cols: Sequence[Column]) -> Column:
    """Return the tokens consumed from all sources by the time this source has supplied `demand`."""
    num_segments = len(total_rate_cols) - 1
    rates = F.col("rates")
    total_rates = F.array(*total_rate_cols)
    demand_at_knots = _cumulative_integrals([rates[k] for k in range(num_segments + 1)])
    segment = sum(
        ((knot_demand <= demand).cast("int") for knot_demand in demand_at_knots[1:-1]),
        F.lit(0),
    )
    # Demand is quadratic in time within a segment. This root formula also handles constant weights.
    remainder = (demand - F.array(*demand_at_knots)[segment]) * num_segments
    discriminant = (
        rates[segment] * rates[segment]
        + 2 * (rates[segment + 1] - rates[segment]) * remainder
    )
    denominator = rates[segment] + F.sqrt(F.greatest(discriminant, F.lit(0.0)))
    elapsed = F.coalesce(F.try_divide(2 * remainder, denominator), F.lit(0.0))
    mean_rate = (
        total_rates[segment]
        + (total_rates[segment + 1] - total_rates[segment]) * elapsed / 2
    )
    return F.rint(
        F.array(*_cumulative_integrals(total_rate_cols))[segment]
        + mean_rate * elapsed / num_segments
    ).cast("long")


def _cumulative_integrals(rates: Sequence[Column]) -> list[Column]:
    """Integrate a schedule up to each knot (trapezoidal rule), with training time scaled to 1."""
    areas = ((left + right) / (2 * (len(rates) - 1)) for left, right in pairwise(rates))
    return list(accumulate(areas, initial=F.lit(0.0)))


def _source_key() -> Column:
    """Wrap `source` in an array to form a null-safe join key."""
    return F.array(F.col("source").cast("string")).alias("source_key")
