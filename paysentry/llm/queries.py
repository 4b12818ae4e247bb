"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `embeddings`
(vec_id, embedding) and `pages` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.byte_bpe import read_ranks, with_token_ids
from paysentry.llm.embedding_dedup import group_similar_embeddings
from paysentry.llm.html_extraction import fit_block_weights, with_main_text
from paysentry.llm.jaccard_join import group_by_jaccard
from paysentry.llm.language import fit_language_model, with_language
from paysentry.llm.mixing import (
    plan_curriculum,
    assign_schedules_round_robin,
    word_count,
)
from paysentry.llm.quality import evaluate_quality
from paysentry.llm.relations import stored
from paysentry.llm.token_files import read_token_files, tokenize_to_files
from paysentry.llm.toxicity import fit_toxicity, with_toxicity
from paysentry.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from paysentry.session import new_workspace_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# Source weights at the start, middle and end of training: high weights decay and low weights ramp
# up. Over the full run they average 5, 2 and 1.
SCHEDULES = ((7, 5, 3), (2, 2, 2), (0, 1, 2))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "give the folder of tokenizer files, or name it in TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, name)


def is_held_out() -> Column:
    """Flag documents in the 25% holdout split, which is excluded from model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = with_language(docs, fit_language_model(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out(), "lang_pred", "score", "bits_per_byte"
    )


def find_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and keep flag at cosine similarity >= 0.9."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.75 on five-word shingles."""
    return group_by_jaccard(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes its cohort's quality filter."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = evaluate_quality(read_table(spark, data_dir, "documents"))
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocab = read_ranks(vocabulary_path(RANKS_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return with_token_ids(docs, vocab, packed=True, decode=True).select(
        "doc_id",
        F.expr("length(token_ids) DIV 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to `URL_RULES`. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split's labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return with_toxicity(docs, model).select(
        "doc_id", is_held_out(), "score", "predicted"
    )


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_table(spark, data_dir, "pages")
    extracted = with_main_text(pages, fit_block_weights(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's allocation and positions under `SCHEDULES`, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = stored(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    return (
        plan_curriculum(
            doc_sizes,
            assign_schedules_round_robin(doc_sizes, SCHEDULES),
            size=F.col("size"),
        )
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "positions"
        )
        .orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_workspace_path(spark, "token-files")
    tokenize_to_files(docs, vocabulary_path(TOKENIZER_FILE, tokenizer_dir), output_dir)
    tokenized_docs = read_token_files(spark, output_dir, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
