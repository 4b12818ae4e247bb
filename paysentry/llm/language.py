"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is parsed greedily into the longest phrases that occur in a language's exemplar text. Each
phrase costs the bits needed to encode its offset in that exemplar, and the language with the lowest
total cost is predicted. Prediction takes one pass over the texts and needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.literals import typed_literal
from paysentry.llm.batches import (
    to_struct_array,
    value_lengths,
    cache_per_worker,
    apply_in_chunks,
)
from paysentry.llm.relations import hash_bucket, temp_column_name, with_struct_fields
from paysentry.llm.suffix_automaton import SuffixAutomaton, count_phrases
from paysentry.llm.texts import normalize_letters, sanitize_text
from paysentry.session import few_rows

UNDETERMINED = "und"

_PASSAGE_CHARS = 200
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """Exemplar text for each language, ordered by labelled document count, descending."""

    exemplars: dict[str, bytes]


def fit_language_model(
    labelled: DataFrame,
    sample_documents: int = 1_000,
    exemplar_bytes: int = 1 << 16,
    total_bytes: int = 1 << 19,
) -> LanguageModel:
    """Build an exemplar for each `lang` by sampling its `text`.

    Rows with a null in either column, or with no letter in the text, are ignored.

    The sample is bounded: about `sample_documents` documents per language are selected by a hash of
    `doc_id`, and distinct passages are sampled from anywhere in their texts. Each exemplar is
    limited to `exemplar_bytes`, and their combined size to `total_bytes`.
    """
    has_letter = F.col("text").cast("string").rlike(r"\p{L}")
    valid_docs = labelled.filter(F.col("lang").isNotNull() & has_letter).select(
        "doc_id", F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    doc_counts = few_rows(
        valid_docs.groupBy("lang").count(), total_bytes // _PASSAGE_CHARS
    )
    if doc_counts is None:
        raise ValueError(
            "there are too many languages for total_bytes to hold a passage of each"
        )
    doc_counts = dict(doc_counts)
    bytes_per_lang = min(exemplar_bytes, total_bytes // max(1, len(doc_counts)))

    lang_doc_count = typed_literal(doc_counts, "map<string, long>")[F.col("lang")]
    passage_array = F.regexp_extract_all(
        "text", F.lit(rf"(?s)\p{{L}}.{{0,{_PASSAGE_CHARS - 1}}}"), 0
    )
    sample_window = Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    sampled_passages = (
        valid_docs.filter(hash_bucket("doc_id", lang_doc_count) < sample_documents)
        .select("lang", F.explode(passage_array).alias("passage"))
        .distinct()
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= ceil(2 * bytes_per_lang / _PASSAGE_CHARS))
    )
    passages = defaultdict(list)
    for row in sorted(sampled_passages.collect(), key=lambda row: row.place):
        passages[row.lang].append(row.passage)
    return LanguageModel(
        {
            lang: normalize_letters(pa.array([" ".join(passages[lang])]))[0]
            .as_py()
            .encode()[:bytes_per_lang]
            for lang in sorted(passages, key=lambda lang: (-doc_counts[lang], lang))
        }
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the prediction `lang_pred`, its `score` (0 to 1) and its cross-entropy `bits_per_byte`.

    Only `text` is read, and it is never truncated. The score is the predicted language's likelihood
    normalized over all languages and a raw-byte baseline, with log-likelihoods scaled so that the
    evidence grows with the square root of the text length.

    A text that is null or has no letters gets `und`, a score of 0 and a null entropy, as does every
    text if the model has no languages. Ties go to the language with more labelled documents.
    Duplicate rows get identical results. Existing columns with these three names are overwritten
    and all others are preserved. Empty input returns an empty result.
    """
    languages = list(model.exemplars)
    exemplars = list(model.exemplars.values())
    get_automata = cache_per_worker(
        docs.sparkSession, lambda *texts: [*map(SuffixAutomaton, texts)], *exemplars
    )
    # A phrase is encoded as an offset in the exemplar or as one of the 256 literal bytes.
    phrase_bits = np.log2([len(exemplar) + 256 for exemplar in exemplars])

    def predict(texts: pa.Array) -> pa.Array:
        is_scorable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            languages
        )
        lang_index = np.full(len(texts), len(languages))
        score, entropy = np.zeros((2, len(texts)))
        if is_scorable.any():
            normalized = normalize_letters(texts.filter(is_scorable))
            bits = count_phrases(normalized, get_automata()) * phrase_bits
            min_bits = bits.min(axis=1)
            num_bytes = value_lengths(normalized)
            lang_index[is_scorable] = bits.argmin(axis=1)
            log_ratios = (min_bits - np.vstack([bits.T, 8 * num_bytes])) / np.sqrt(
                num_bytes
            )
            score[is_scorable] = np.exp2(-np.logaddexp2.reduce(log_ratios))
            entropy[is_scorable] = min_bits / num_bytes
        return to_struct_array(
            lang_pred=pa.array([*languages, UNDETERMINED]).take(lang_index),
            score=score,
            bits_per_byte=pa.array(entropy, mask=~is_scorable),
        )

    return with_struct_fields(
        docs, apply_in_chunks(predict, sanitize_text(), _PREDICTION_SCHEMA)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.9,
) -> DataFrame:
    """Keep documents predicted to be in a `wanted` language with a score of at least `min_score`.

    `wanted` defaults to all languages in the model, and rows are returned unchanged. This drops
    texts without letters, texts that match two languages about equally well, and texts that match
    none, such as those in an unknown script.
    """
    row_col = temp_column_name()
    predictions = with_language(
        docs.select(F.struct("*").alias(row_col), "text"), model
    )
    is_wanted = F.col("lang_pred").isin(
        list(model.exemplars if wanted is None else wanted)
    )
    return predictions.filter(is_wanted & (F.col("score") >= min_score)).select(
        f"{row_col}.*"
    )
