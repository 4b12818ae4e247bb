"""Count, index and look up the values of categorical features."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.fields import estimate_broadcast_bytes, salt
from paysentry.functions.literals import typed_literal
from paysentry.operators.ordered import with_row_number
from paysentry.schemas import CATEGORICAL_FEATURES
from paysentry.session import MAX_BROADCAST_BYTES, truncate_lineage, few_rows
from paysentry.sources.tables import create_local_dataframe

# Maximum values per column to collect to the driver. Larger lookups stay distributed.
INLINE_ROWS = 500


def unpivot_categories(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot categorical columns into `feature` and `category`, retaining the `keep` columns."""
    stack_args = ", ".join(f"'{name}', {name}" for name in CATEGORICAL_FEATURES)
    return rows.selectExpr(
        *keep,
        f"stack({len(CATEGORICAL_FEATURES)}, {stack_args}) AS (feature, category)",
    )


def index_categories(rows: DataFrame) -> DataFrame:
    """Index each feature's values from 0 by descending frequency, breaking ties by value.

    Each feature's last index is reserved for null, and is later also used for unseen values.
    """
    spark = rows.sparkSession
    null_categories_df = spark.tvf.explode(F.lit(list(CATEGORICAL_FEATURES))).toDF(
        "feature"
    )
    counts_df = (
        unpivot_categories(rows)
        .withColumn("seen", F.lit(True))
        .unionByName(null_categories_df, allowMissingColumns=True)
        .groupBy("feature", "category")
        .agg(F.count("seen").alias("row_count"))
    )
    sort_keys = [F.col("category").isNull(), -F.col("row_count"), "category"]
    local_rows = few_rows(counts_df, INLINE_ROWS)
    if local_rows is not None:
        rank = F.row_number().over(Window.partitionBy("feature").orderBy(*sort_keys))
        ranked_df = (
            create_local_dataframe(spark, local_rows, counts_df.schema)
            .coalesce(1)
            .withColumn("rank", rank)
        )
    else:
        ranked_df = with_row_number(
            truncate_lineage(counts_df), "rank", sort_keys, partition_by=["feature"]
        )
    index = (F.col("rank") - 1).cast("int").alias("category_index")
    return ranked_df.select("feature", index, "category", "row_count")


class CategoryLookup:
    """Maps categories to numeric values using a lookup table of `feature`, `category` and `value`.

    The strategy for each column depends on the measured size of its lookup. Small lookups are
    inlined as literals, and larger ones are broadcast. Those too large to broadcast use a shuffle
    join, salted to mitigate skew. Values of duplicate entries are summed.

    Attributes:
        table: the three-column lookup table, materialized for cheap reuse.
    """

    def __init__(self, table: DataFrame, value: str):
        self.table = table.select("feature", "category", value)
        self._value = value
        self._joined_bytes: dict[str, int] = {}
        local_rows = few_rows(self.table, INLINE_ROWS)
        if local_rows is not None:
            self.table = create_local_dataframe(
                table.sparkSession, local_rows, self.table.schema
            )
        else:
            summed_df = self.table.groupBy("feature", "category").agg(
                F.sum(value).alias(value)
            )
            self.table = truncate_lineage(summed_df)
            size_bytes = F.sum(estimate_broadcast_bytes("category"))
            feature_stats = (
                self.table.groupBy("feature")
                .agg(F.count("category"), size_bytes)
                .collect()
            )
            self._joined_bytes = {
                name: size_bytes
                for name, count, size_bytes in feature_stats
                if count > INLINE_ROWS
            }
            needs_join = F.col("feature").isin(list(self._joined_bytes))
            local_rows = self.table.filter(
                ~needs_join | F.col("category").isNull()
            ).collect()
        self._inline: dict[str, dict[str | None, float]] = defaultdict(
            lambda: defaultdict(float)
        )
        for feature, category, entry_value in local_rows:
            self._inline[feature][category] += entry_value

    def without_category(self) -> dict[str, float]:
        """Return the value of each feature's null-category entry, which never matches any input."""
        return {
            name: values[None]
            for name, values in self._inline.items()
            if None in values
        }

    def attach(self, rows: DataFrame, suffix: str) -> DataFrame:
        """Add a `<feature><suffix>` column per feature, set to null if there is no exact match."""
        lookup_columns = {}
        for name in CATEGORICAL_FEATURES:
            if name in self._joined_bytes:
                rows = self._joined(rows, name).withColumnRenamed(
                    "_value", name + suffix
                )
            else:
                mapping = {
                    category: value
                    for category, value in self._inline[name].items()
                    if category is not None
                }
                lookup_columns[name + suffix] = F.try_element_at(
                    typed_literal(mapping, "map<string,double>"), name
                )
        return rows.withColumns(lookup_columns)

    def _joined(self, rows: DataFrame, name: str) -> DataFrame:
        lookup_df = self.table.filter(F.col("feature") == name).select(
            F.col("category").alias(name), F.col(self._value).alias("_value")
        )
        if self._joined_bytes[name] <= MAX_BROADCAST_BYTES:
            joined_df = rows.join(F.broadcast(lookup_df), name, "left")
        else:
            salted_df = rows.withColumn("_salt", salt(F.struct("*")))
            salted_lookup_df = (
                salted_df.select(name, "_salt").distinct().join(lookup_df, name)
            )
            joined_df = salted_df.join(salted_lookup_df, [name, "_salt"], "left")
        return joined_df.select(*rows.columns, "_value")
