"""Import and export models as standard MLlib pipelines for use with other Spark applications.

Pipeline input columns use the wire format's mixed-case names. MLlib holds a pipeline's categories
and weights in driver memory, so these functions do too.
"""

from bisect import bisect_right
from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    Bucketizer,
    OneHotEncoder,
    OneHotEncoderModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.fields import all_not_null
from paysentry.model.logistic import INTERCEPT, TERM_SCHEMA, FraudModel
from paysentry.model.training import MAX_ITERATIONS, TOLERANCE
from paysentry.schemas import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    TRAINING_RECORD,
)
from paysentry.sources.tables import SnapshotTable, create_local_dataframe

_WIRE_NAMES = {name.lower(): name for name in TRAINING_RECORD.names}


def fit_pipeline(
    train_df: DataFrame, numeric_cols: Sequence[str] = NUMERIC_FEATURES
) -> PipelineModel:
    """Fit a pipeline of feature stages and an unregularised logistic regression on usable rows."""
    renamed_df = train_df.withColumnsRenamed(_WIRE_NAMES)
    categorical_cols = [_WIRE_NAMES[name] for name in CATEGORICAL_FEATURES]
    indexer = StringIndexer(
        inputCols=categorical_cols,
        outputCols=[f"{name}_index" for name in categorical_cols],
    )
    categories_by_feature = dict(
        zip(
            CATEGORICAL_FEATURES,
            map(list, indexer.fit(renamed_df).labelsArray),
            strict=True,
        )
    )
    stages = _build_feature_stages(
        renamed_df.sparkSession, numeric_cols, categories_by_feature
    )
    classifier = LogisticRegression(
        labelCol=_WIRE_NAMES[LABEL],
        family="binomial",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    return PipelineModel(
        [*stages, classifier.fit(PipelineModel(stages).transform(renamed_df))]
    )


def to_pipeline(model: FraudModel) -> PipelineModel:
    """Convert `model` to a fitted pipeline with identical weights."""
    weights: dict[str, dict[str, float]] = {name: {} for name in CATEGORICAL_FEATURES}
    for feature, category, weight in sorted(
        model.terms.filter("category IS NOT NULL").collect()
    ):
        weights[feature][category] = weights[feature].get(category, 0.0) + weight
    categories_by_feature = {
        name: list(category_weights) for name, category_weights in weights.items()
    }
    stages = _build_feature_stages(
        model.terms.sparkSession, list(model.number_weights), categories_by_feature
    )
    coefficients = [
        w for group in (model.number_weights, *weights.values()) for w in group.values()
    ]
    classifier = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        f"LogisticRegression_{uuid4().hex[:12]}",
        Vectors.dense(coefficients),
        float(model.intercept),
    )
    return PipelineModel([*stages, LogisticRegressionModel(classifier)])


def save_pipeline(spark: SparkSession, pipeline: PipelineModel, path: str) -> str:
    """Save a pipeline as the next version under `path` and return the directory Spark can load.

    Readers of `path` switch to the new version atomically. Earlier versions are retained.
    """
    version_dir = SnapshotTable(spark, path).next_folder()
    version_dir.publish(pipeline.save)
    return version_dir.path


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest version written by `save_pipeline`, or `path` itself if it is unversioned."""
    versions = SnapshotTable(spark, path).folder.labels("version")
    return PipelineModel.load(f"{path}/version={versions[-1]}" if versions else path)


def with_pipeline_score(df: DataFrame, pipeline: PipelineModel) -> DataFrame:
    """Add `pipeline_score` and `prediction`, both null if any numeric feature is null."""
    input_cols = {name.lower() for name in pipeline.stages[-2].getInputCols()}
    numeric_cols = [name for name in df.columns if name in input_cols]
    filled_df = df.select(
        F.struct("*").alias("_row"), *numeric_cols, *CATEGORICAL_FEATURES
    ).fillna(0, numeric_cols)
    scored_df = pipeline.transform(filled_df.withColumnsRenamed(_WIRE_NAMES))
    is_complete = all_not_null(f"_row.{name}" for name in numeric_cols)
    return scored_df.select(
        "_row.*",
        F.when(is_complete, vector_to_array(F.col("probability"))[1]).alias(
            "pipeline_score"
        ),
        F.when(is_complete, F.col("prediction").cast("int")).alias("prediction"),
    )


def import_pipeline(spark: SparkSession, path: str, name: str) -> FraudModel:
    """Load the pipeline saved under `path` as a `FraudModel` for scoring."""
    return to_fraud_model(spark, load_pipeline(spark, path), name)


def to_fraud_model(
    spark: SparkSession, pipeline: PipelineModel, name: str
) -> FraudModel:
    """Convert a pipeline to a `FraudModel` that produces the same scores.

    The pipeline must consist of string indexers, bucketizers of their indexes, one-hot encoders, an
    assembler and a binary logistic regression.
    """
    *feature_stages, assembler, classifier = pipeline.stages
    if not (
        isinstance(assembler, VectorAssembler)
        and isinstance(classifier, LogisticRegressionModel)
    ):
        raise ValueError(
            "the pipeline must end with an assembler and a logistic regression"
        )

    # Map each column to (feature, {category: index}). The `None` key covers null and unseen values.
    encodings: dict[str, tuple[str, dict[str | None, int]]] = {}
    vector_sizes: dict[str, int] = {}
    for stage in feature_stages:
        if isinstance(stage, StringIndexerModel):
            for (input_col, output_col), categories in zip(
                _get_input_output_columns(stage), stage.labelsArray, strict=True
            ):
                encodings[output_col] = input_col.lower(), {
                    v: i for i, v in enumerate([*categories, None])
                }
        elif isinstance(stage, Bucketizer) and stage.getInputCol() in encodings:
            (feature, index_map), inner_splits = (
                encodings[stage.getInputCol()],
                stage.getSplits()[1:-1],
            )
            buckets = {
                value: bisect_right(inner_splits, i) for value, i in index_map.items()
            }
            encodings[stage.getOutputCol()] = feature, buckets
        elif isinstance(stage, OneHotEncoderModel):
            for (input_col, output_col), size in zip(
                _get_input_output_columns(stage), stage.categorySizes, strict=True
            ):
                encodings[output_col] = encodings[input_col]
                vector_sizes[output_col] = (
                    size + (stage.getHandleInvalid() == "keep") - stage.getDropLast()
                )
        else:
            raise ValueError(f"can't import a pipeline with a {type(stage).__name__}")

    weights = iter(classifier.coefficients.toArray().tolist())
    terms = [(INTERCEPT, None, classifier.intercept)]
    for column in assembler.getInputCols():
        if column not in vector_sizes:
            terms.append((column.lower(), None, next(weights)))
            continue
        (feature, index_map), category_weights = encodings[column], [
            next(weights) for _ in range(vector_sizes[column])
        ]
        if index_map[None] < len(category_weights):
            raise ValueError(f"can't import {column}: it has a slot for unseen values")
        terms += [
            (feature, value, category_weights[i])
            for value, i in index_map.items()
            if i < len(category_weights)
        ]
    return FraudModel(name, create_local_dataframe(spark, terms, TERM_SCHEMA))


def _build_feature_stages(
    spark: SparkSession,
    numeric_cols: Sequence[str],
    categories_by_feature: dict[str, list[str]],
) -> list[Transformer]:
    """Build the stages that assemble `features` from numeric columns and one-hot categories.

    The encoder names its vector slots after the category values and rejects empty names, so an
    identity bucketizer is inserted before it.
    """
    index_stages, encoder_cols = [], {}
    for feature, categories in categories_by_feature.items():
        if categories:
            name, splits = _WIRE_NAMES[feature], list(range(len(categories) + 2))
            index_col = f"{name}_index"
            bucket_col = f"{name}_slot"
            index_stages.append(
                StringIndexerModel.from_labels(categories, name, index_col, "keep")
            )
            index_stages.append(
                Bucketizer(splits=splits, inputCol=index_col, outputCol=bucket_col)
            )
            encoder_cols[bucket_col] = f"{name}_block"
    encoder = OneHotEncoder(
        inputCols=list(encoder_cols), outputCols=list(encoder_cols.values())
    )
    empty_indexed_df = PipelineModel(index_stages).transform(
        create_local_dataframe(spark, [], TRAINING_RECORD)
    )
    input_cols = [
        *(_WIRE_NAMES.get(name, name) for name in numeric_cols),
        *encoder_cols.values(),
    ]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    return (
        [*index_stages, encoder.fit(empty_indexed_df), assembler]
        if encoder_cols
        else [assembler]
    )


def _get_input_output_columns(
    stage: StringIndexerModel | OneHotEncoderModel,
) -> list[tuple[str, str]]:
    """Return the (input, output) column pairs of a single-column or multi-column stage."""
    if stage.isSet("inputCols"):
        return list(zip(stage.getInputCols(), stage.getOutputCols(), strict=True))
    return [(stage.getInputCol(), stage.getOutputCol())]
