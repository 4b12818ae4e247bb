"""Encode rows as feature vectors for training the classifier."""

from collections.abc import Sequence
from itertools import repeat

import numpy as np
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.model.categories import CategoryLookup, index_categories
from paysentry.model.logistic import INTERCEPT, TERM_SCHEMA
from paysentry.schemas import CATEGORICAL_FEATURES, DOUBLE, INT, TEXT, build_schema
from paysentry.sources.tables import create_local_dataframe

_SLOT_SCHEMA = build_schema(feature=TEXT, category_index=INT, weight=DOUBLE)


class FeatureEncoder:
    """Learns a category vocabulary from training data and encodes rows as feature vectors.

    Each vector contains the unscaled numeric features, followed by a one-hot block per categorical
    column with a slot for each learned value. Null and unseen values are encoded as all zeros.

    Attributes:
        row_count: number of training rows.
    """

    def __init__(self, training_df: DataFrame):
        vocabulary_df = index_categories(training_df)
        first_feature_df = vocabulary_df.filter(
            F.col("feature") == CATEGORICAL_FEATURES[0]
        )
        self.row_count = first_feature_df.agg(F.sum("row_count")).first()[0]
        self._indexes = CategoryLookup(vocabulary_df, "category_index")
        null_indexes = self._indexes.without_category()
        self._widths = {
            name: int(null_indexes[name])
            for name in CATEGORICAL_FEATURES
            if null_indexes[name]
        }

    def with_vectors(self, df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
        """Add the `features` vector column. Every row must have all `numeric_columns` populated."""
        index_columns = {
            f"{name}_slot": F.coalesce(f"{name}_index", F.lit(float(width))).alias(
                f"{name}_slot",
                metadata={"ml_attr": {"type": "nominal", "num_vals": width + 1}},
            )
            for name, width in self._widths.items()
        }
        one_hot_columns = [f"{name}_block" for name in self._widths]
        encoded_df = self._indexes.attach(df, "_index").select(
            "*", *index_columns.values()
        )
        if one_hot_columns:
            encoder = OneHotEncoder(
                inputCols=list(index_columns), outputCols=one_hot_columns, dropLast=True
            )
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        assembler = VectorAssembler(
            inputCols=[*numeric_columns, *one_hot_columns], outputCol="features"
        )
        return assembler.transform(encoded_df).select(*df.columns, "features")

    def terms(
        self, numeric_columns: Sequence[str], intercept: float, weights: np.ndarray
    ) -> DataFrame:
        """Build the model terms DataFrame from the intercept and one weight per vector slot."""
        block_ends = np.cumsum([len(numeric_columns), *self._widths.values()])
        numeric_weights, *category_weights = np.split(weights, block_ends[:-1])
        numeric_terms = zip(
            [INTERCEPT, *numeric_columns],
            repeat(None),
            [intercept, *numeric_weights.tolist()],
        )
        slot_rows = (
            (name, index, weight)
            for name, block in zip(self._widths, category_weights, strict=True)
            for index, weight in enumerate(block.tolist())
        )
        spark = self._indexes.table.sparkSession
        category_terms_df = self._indexes.table.join(
            create_local_dataframe(spark, slot_rows, _SLOT_SCHEMA),
            _SLOT_SCHEMA.names[:2],
        )
        return create_local_dataframe(spark, numeric_terms, TERM_SCHEMA).union(
            category_terms_df.select(*TERM_SCHEMA.names)
        )


def non_zero_entries(vector: Column) -> dict[str, Column]:
    """Return a vector's `vector_size`, and the `slots` and `slot_values` of its non-zero entries."""
    vector_struct = F.unwrap_udt(vector)
    indices = vector_struct["indices"]
    values = vector_struct["values"]
    dense_indices = F.array_compact(
        F.transform(values, lambda value, i: F.when(value != 0, i))
    )
    return {
        "vector_size": F.coalesce(vector_struct["size"], F.size(values)),
        "slots": F.coalesce(indices, dense_indices),
        "slot_values": F.array_remove(values, 0.0),
    }
