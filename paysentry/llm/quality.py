"""Quality rules: reject documents whose statistics are outliers in their language and source.

Only DataFrame functions are used. The texts are read once, and the fit runs on a narrow table.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions.fields import all_of
from paysentry.llm.relations import temp_column_name, stored, join_lookup
from paysentry.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from paysentry.llm.texts import WORD_PATTERN, sanitize_text, split_words

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3
# Features are rounded to multiples of this step, so their sums are exact in any order.
_QUANTIZATION_STEP = 1 / 64


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    Attributes:
        min_words: a base rule; documents with fewer words fail.
        max_repeat_percent: a base rule; documents with a higher percentage of their words in
            repeated trigrams fail.
        inlier_share: the fraction of a normally distributed cohort within the distance cutoff.
        min_cohort: a source with fewer documents in a language falls back to the language's
            estimate, and a language with fewer falls back to the corpus-wide estimate.
        least_spread: the minimum standard deviation of each transformed statistic.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    inlier_share: float = 0.9999
    min_cohort: int = 30
    least_spread: float = 0.08


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `text_statistics`, plus `base_failed`, `distance` and the `kept` flag.

    All documents that pass the base rules are used in a minimum covariance determinant (MCD) fit
    for their `lang` and `source`. `distance` is the Mahalanobis distance under that fit, or null
    for documents that fail the base rules.

    A null or empty text has no words and fails the base rules. Length is not a fitted statistic,
    and texts are never truncated. A null language or source is treated as its own value, and null
    ids are passed through. Duplicate rows each count towards the fit and get the same result, and
    points tied at the boundary of the fitted half split its remaining weight. Other columns are
    ignored, and empty input returns an empty result.
    """
    too_short = F.col("n_words") < max(1, rules.min_words)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    features = [
        F.rint(x / rules.least_spread / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
        for x in _transformed_statistics()
    ]
    doc_stats = (
        stored(text_statistics(docs), "text-statistics")
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn("point", F.when(~F.col("base_failed"), F.array(*features)))
    )
    cohort_keys = [_cohort_key(), _cohort_key("lang"), _cohort_key("lang", "source")]
    points = doc_stats.filter(~F.col("base_failed")).select(
        F.explode(F.array(*cohort_keys)).alias("cohort"),
        "point",
        F.col("fingerprint").alias("spread"),
    )
    estimates = fit_robust_covariance(points, len(features))
    reliable_estimates = estimates.filter(F.col("estimate.rows") >= rules.min_cohort)
    corpus_estimate = (
        estimates.filter(F.col("cohort") == cohort_keys[0]).select("estimate").scalar()
    )

    with_estimates = doc_stats.withColumn("norm", corpus_estimate)
    for cohort_key in cohort_keys[1:]:
        with_estimates = (
            join_lookup(
                with_estimates.withColumn("cohort", cohort_key),
                reliable_estimates,
                "cohort",
                "fingerprint",
            )
            .withColumn("norm", F.coalesce("estimate", "norm"))
            .drop("cohort", "estimate")
        )
    distance = F.sqrt(
        squared_mahalanobis_distance(F.col("point"), F.col("norm"), len(features))
    )
    cutoff = chi_square_quantile(rules.inlier_share, len(features)) ** 0.5
    passes_rules = ~F.col("base_failed") & (F.col("distance") <= cutoff)
    return (
        with_estimates.withColumn("distance", distance)
        .withColumn("kept", passes_rules)
        .drop("point", "norm")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, unchanged. Ids may be null or repeated."""
    key_col = temp_column_name()
    rejected = evaluate_quality(docs, rules).filter(~F.col("kept"))
    rejected_keys = rejected.select(F.struct("doc_id", "fingerprint").alias(key_col))
    return docs.join(
        rejected_keys, F.struct("doc_id", _fingerprint()) == F.col(key_col), "left_anti"
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, a `fingerprint` of those and the text, and six counts.

    - `n_words`: words, delimited by ASCII whitespace.
    - `word_chars`: code points in those words.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_capitals`: uppercase letters.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in any word trigram that occurs more than once.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    id_cols = ["doc_id", F.col("lang").cast("string"), F.col("source").cast("string")]
    split_cols = {
        "words": split_words(text),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(F.col("windows")),
    }
    return (
        docs.select(*id_cols, _fingerprint(), sanitize_text().alias("text"))
        .withColumns(split_cols)
        .withColumn("windows", _sorted_windows(words))
        .select(
            *id_cols,
            "fingerprint",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def _transformed_statistics() -> list[Column]:
    """Return the features to fit, using square-root and log transforms to stabilize variance."""
    num_words = F.col("n_words")
    num_chars = F.col("word_chars")
    return [
        F.log(num_chars / num_words),
        F.sqrt(F.col("n_symbols") / num_words),
        F.sqrt(F.col("n_capitals") / num_chars),
        F.sqrt(F.col("n_dup_lines") / num_words),
        F.col("n_repeat_words") / num_words,
    ]


def _sorted_windows(words: Column) -> Column:
    """Return the word n-grams with their positions, sorted so that equal n-grams are adjacent.

    Trailing n-grams extend past the end and are padded with nulls, so they never match.
    """
    num_words = F.size(words)
    shifted = (
        F.slice(words, k + 1, num_words).alias(f"word{k}") for k in range(_WINDOW_WORDS)
    )
    return F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(0), num_words).alias("place"))
    )


def _count_words_in_repeats(ngrams: Column) -> Column:
    def equals_previous(i: Column) -> Column:
        word_matches = [
            ngrams[i][f"word{k}"] == ngrams[i - 1][f"word{k}"]
            for k in range(_WINDOW_WORDS)
        ]
        return all_of(reversed(word_matches))

    def get_word_positions(i: Column) -> Column:
        starts = ngrams[i]["place"], ngrams[i - 1]["place"]
        return F.array(*(start + k for start in starts for k in range(_WINDOW_WORDS)))

    repeat_indices = F.filter(F.sequence(F.lit(1), F.size(ngrams) - 1), equals_previous)
    num_covered = F.size(
        F.array_distinct(F.flatten(F.transform(repeat_indices, get_word_positions)))
    )
    return F.when(F.size(ngrams) > 1, num_covered).otherwise(0)


def _cohort_key(*columns: str) -> Column:
    return F.xxhash64(F.lit(len(columns)), *(F.struct(F.isnull(c), c) for c in columns))


def _fingerprint() -> Column:
    string_cols = (F.col(name).cast("string") for name in ("lang", "source", "text"))
    return F.xxhash64("doc_id", *(F.struct(F.isnull(c), c) for c in string_cols)).alias(
        "fingerprint"
    )
