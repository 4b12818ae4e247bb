"""Pipeline that converts raw documents to token ids in training order.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return unmodified rows of `documents`.

Stages that send text to Python workers lower the session's Arrow batch size to save executor
memory. The setting is not restored, because the returned DataFrames are evaluated lazily.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.batches import use_small_batches
from paysentry.llm.byte_bpe import read_ranks, with_token_ids
from paysentry.llm.jaccard_join import drop_near_duplicates
from paysentry.llm.language import fit_language_model, filter_by_language
from paysentry.llm.mixing import assign_schedules_round_robin, order_for_training
from paysentry.llm.quality import drop_low_quality
from paysentry.llm.queries import RANKS_FILE, SCHEDULES, read_table, vocabulary_path
from paysentry.llm.relations import stored
from paysentry.llm.texts import sanitize_text


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within their language and source."""
    return drop_low_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    The prediction need not match the document's own label. An unlabelled corpus yields no rows.
    """
    use_small_batches(spark)
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster, plus all rows with no words or no id."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document at most twice, in curriculum order, skipping those with no words."""
    return order_for_training(docs, assign_schedules_round_robin(docs, SCHEDULES))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise text, returning `doc_id`, `source`, `token_ids`, `n_tokens` and a round-trip flag.

    Sort by `shard`, `split` and `row` to restore the input file order. Null text has no token ids.
    Other input columns are dropped.
    """
    use_small_batches(spark)
    vocabulary = read_ranks(vocabulary_path(RANKS_FILE))
    position_columns = {
        "shard": F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast(
            "int"
        ),
        "split": F.input_file_block_start(),
        "row": F.monotonically_increasing_id(),
    }
    indexed_docs = docs.select("doc_id", "source", "text").withColumns(position_columns)
    return with_token_ids(indexed_docs, vocabulary, decode=True).select(
        "doc_id",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitize_text().cast("binary")).alias("decodes_back"),
        *position_columns,
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output in the shared directory.

    Every stage accepts an empty table. See the individual operators for other edge cases.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
