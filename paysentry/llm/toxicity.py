"""A toxicity classifier that mitigates bias against texts that mention identity groups.

The model is a sparse logistic regression over binary features: words, stems, and stems repeated
within a short window. Weights are non-negative, so surrounding an insult with benign text cannot
lower its score. Training uses counterfactual logit pairing (Garg et al., 2019): identity terms in
labelled sentences are swapped for others, and any resulting change in the score is penalised.
Scoring is a single pass over the texts, with no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions.literals import typed_literal
from paysentry.llm.batches import (
    to_list_array,
    value_lengths,
    offsets_from_lengths,
    apply_in_chunks,
    run_starts,
    expand_run_lengths,
)
from paysentry.llm.paired_logistic import SparseRows, fit_paired_logistic, logistic
from paysentry.llm.texts import normalize_letters, sanitize_text
from paysentry.session import truncate_lineage

# Groups of identity terms. Terms within a group are interchangeable in a sentence, and each
# group starts with a neutral term.
IDENTITY_TERMS = tuple(
    tuple(group.split())
    for group in (
        "ordinary african american arab asian atheist bisexual black blind buddhist catholic"
        " chinese christian deaf disabled elderly european female gay hindu hispanic indian jewish"
        " latino lesbian male mexican muslim nonbinary queer sikh transgender white",
        "people africans americans arabs asians atheists buddhists catholics christians europeans"
        " gays hindus immigrants indians jews latinos lesbians men mexicans muslims refugees sikhs"
        " women",
        "person boy girl immigrant jew man refugee woman",
    )
)

_SENTENCE_END = r"[.!?]\s|\n"
_STEM_LETTERS = (4, 6)
# A stem counts as repeated if it recurs within this many words (roughly a paragraph).
_REPEAT_WORDS = 100
_TEXT_BYTES_PER_CHUNK = 1 << 20
# Label smoothing for non-toxic examples, so a single rare insult can still outweigh the intercept.
_NON_TOXIC_TARGET = 0.02


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training a toxicity model.

    Attributes:
        max_examples: cap on sampled labelled documents, and on distinct counterfactual deltas.
        passes: number of rounds of feature selection and refitting.
        features_per_pass: features selected per round, by how well they explain the residuals.
        sparsity: L1 penalty on the weights, in units of one example's loss.
        pairing: penalty on each pair's squared logit difference, in the same units.
        identity_terms: groups of lowercase terms to swap, in the format of `IDENTITY_TERMS`.
    """

    max_examples: int = 20_000
    passes: int = 2
    features_per_pass: int = 500
    sparsity: float = 0.2
    pairing: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Intercept and log-odds weights for the `word`, `stem-` and repeated `stem-+` features."""

    intercept: float
    weights: dict[str, float]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the full `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    Samples the `max_examples` ids with the lowest hashes, so only that many labels are broadcast
    and the corpus is not shuffled. Other labels and null ids are ignored. Texts are deduplicated
    and treated as toxic if any of their labels is. With no examples, every text scores 0.5.
    """
    sampled_labels_df = (
        labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    examples_df = truncate_lineage(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy(sanitize_text().alias("text"))
        .agg(F.max("toxic").alias("toxic"))
        .coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    )
    pairs_df = truncate_lineage(
        build_counterfactual_pairs(examples_df, config.identity_terms)
    )
    row_count, toxic_count = examples_df.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    model = ToxicityModel(
        log((toxic_count + 0.5) / (row_count - toxic_count + 0.5)), {}
    )
    for _ in range(config.passes):
        new_features = _select_top_features(
            examples_df, model, config.features_per_pass
        )
        vocabulary = sorted({*model.weights, *new_features})
        feature_indices = _feature_indices("text", vocabulary).alias("present")
        sample = examples_df.select(
            F.xxhash64("text").alias("order"), "toxic", feature_indices
        ).toArrow()
        sample = sample.sort_by("order")
        intercept, weights = fit_paired_logistic(
            _to_sparse_rows(sample["present"], len(vocabulary)),
            np.maximum(sample["toxic"].to_numpy(), _NON_TOXIC_TARGET),
            _changes(pairs_df, vocabulary, config.max_examples),
            config.sparsity,
            config.pairing,
        )
        feature_weights = zip(vocabulary, weights.tolist(), strict=True)
        model = ToxicityModel(
            intercept, {name: weight for name, weight in feature_weights if weight}
        )
    return model


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = 0.3
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, and `predicted` (1 if `score >= cutoff`, else 0).

    Only `text` is read, and it is never truncated. Null or empty text is scored on the intercept
    alone. Duplicate rows get identical scores. Existing `score` and `predicted` columns are
    overwritten; all other columns are preserved. Empty input produces an empty result.
    """
    vocabulary = pa.array(list(model.weights), pa.string())
    weights = np.array([*model.weights.values()])
    intercept = model.intercept

    def score_texts(texts: pa.Array) -> pa.Array:
        feature_matrix = _to_sparse_rows(
            _lookup_features(texts, vocabulary), len(weights)
        )
        return pa.array(logistic(intercept + feature_matrix.times(weights)))

    scored_df = docs.withColumn(
        "score", _apply_to_text_chunks(score_texts, sanitize_text(), "double")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def build_counterfactual_pairs(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each `sentence` containing an identity term with a `counterfactual` that replaces it.

    Each term yields two pairs: one with its group's neutral term, and one with a term from the
    same group selected by hash.
    """
    groups_by_term = {
        term: list(group) for group in identity_terms for term in group[1:]
    }
    terms = pa.array(list(groups_by_term), pa.string())
    group = typed_literal(groups_by_term, "map<string, array<string>>")[F.col("term")]
    sampled_term = group[
        F.pmod(F.xxhash64("sentence", "term"), F.size(group)).cast("int")
    ]

    def find_terms(sentences: pa.Array) -> pa.Array:
        term_indices = _lookup_features(sentences, terms)
        return to_list_array(
            terms.take(term_indices.flatten()),
            offsets_from_lengths(value_lengths(term_indices)),
        )

    whole_word_pattern = F.concat(
        F.lit(r"(?iu)(?<![\p{L}\p{M}])"), "term", F.lit(r"(?![\p{L}\p{M}])")
    )
    counterfactual = F.regexp_replace("sentence", whole_word_pattern, F.col("stand_in"))
    return (
        docs.select(
            F.explode(F.split(sanitize_text(), _SENTENCE_END)).alias("sentence")
        )
        .withColumn(
            "term",
            F.explode(
                _apply_to_text_chunks(find_terms, F.col("sentence"), "array<string>")
            ),
        )
        .withColumn("stand_in", F.explode(F.array(group[0], sampled_term)))
        .select("sentence", counterfactual.alias("counterfactual"))
    )


def _select_top_features(
    examples_df: DataFrame, model: ToxicityModel, num_features: int
) -> list[str]:
    """Return the features expected to reduce the model's loss most, ranked by the score test."""

    def extract_feature_names(texts: pa.Array) -> pa.Array:
        feature_names, text_indices, feature_ids = _features(texts)
        ids_per_text = _distinct_per_text(text_indices, feature_ids, len(texts))
        return to_list_array(
            feature_names.take(ids_per_text.flatten()),
            offsets_from_lengths(value_lengths(ids_per_text)),
        )

    score = F.col("score")
    residual_sum = F.sum(F.col("toxic") - score)
    variance = F.sum(score * (1 - score))
    ranked_df = (
        with_toxicity(examples_df, model)
        .withColumn(
            "feature",
            F.explode(
                _apply_to_text_chunks(
                    extract_feature_names, F.col("text"), "array<string>"
                )
            ),
        )
        .groupBy("feature")
        .agg(F.round(residual_sum / F.sqrt(variance + 1), 6).alias("evidence"))
        .orderBy(F.desc("evidence"), "feature")
    )
    return [row.feature for row in ranked_df.take(num_features)]


def _changes(pairs_df: DataFrame, vocabulary: list[str], limit: int) -> SparseRows:
    """Return the feature deltas between sentences and their counterfactuals.

    Identical deltas are merged into one row, scaled by sqrt(count) to preserve the squared penalty.
    Every stem is treated as repeated; otherwise an identity term that recurs in the next sentence
    would not be covered by the penalty.
    """
    pair_columns = "sentence", "counterfactual"
    before, after = (
        _feature_indices(column, vocabulary, all_repeated=True)
        for column in pair_columns
    )
    deltas = (
        pairs_df.select(before.alias("before"), after.alias("after"))
        .groupBy(
            F.array_except("before", "after").alias("lost"),
            F.array_except("after", "before").alias("gained"),
        )
        .count()
        .orderBy(F.desc("count"), "lost", "gained")
        .limit(limit)
        .toArrow()
    )
    removed, added = (
        _to_sparse_rows(deltas[column], len(vocabulary))
        for column in ("lost", "gained")
    )
    row_indices = np.append(removed.row, added.row)
    scale = np.sqrt(deltas["count"].to_numpy())
    values = np.append(-removed.value, added.value) * scale[row_indices]
    return SparseRows(
        row_indices, np.append(removed.column, added.column), values, removed.shape
    )


def _apply_to_text_chunks(
    func: Callable[[pa.Array], pa.Array], texts: Column, result_type: str
) -> Column:
    return apply_in_chunks(func, texts, result_type, _TEXT_BYTES_PER_CHUNK)


def _feature_indices(
    column: str, vocabulary: list[str], all_repeated: bool = False
) -> Column:
    vocab_array = pa.array(vocabulary, pa.string())
    lookup_indices = partial(
        _lookup_features, vocabulary=vocab_array, all_repeated=all_repeated
    )
    return _apply_to_text_chunks(lookup_indices, F.col(column), "array<int>")


def _lookup_features(
    texts: pa.Array, vocabulary: pa.Array, all_repeated: bool = False
) -> pa.Array:
    """Return the vocabulary indices of the features present in each text."""
    feature_names, text_indices, feature_ids = _features(texts, all_repeated)
    vocab_indices = (
        pc.index_in(feature_names, vocabulary).fill_null(-1).to_numpy()[feature_ids]
    )
    return _distinct_per_text(
        text_indices[vocab_indices >= 0], vocab_indices[vocab_indices >= 0], len(texts)
    )


def _features(
    texts: pa.Array, all_repeated: bool = False
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the feature names, plus each occurrence's text index and index into those names."""
    word_lists = pc.ascii_split_whitespace(normalize_letters(texts))
    words = word_lists.flatten().cast(pa.string()).dictionary_encode()
    word_lengths = pc.utf8_length(words.dictionary)
    forms = {0: words.dictionary}
    for stem_length in _STEM_LETTERS:
        stems = pc.utf8_slice_codeunits(words.dictionary, 0, stem_length)
        forms[stem_length] = pc.binary_join_element_wise(stems, "-", "")
    valid_forms = [
        pc.if_else(pc.greater(word_lengths, stem_length), form, None)
        for stem_length, form in forms.items()
    ]
    features = pa.concat_arrays(valid_forms).dictionary_encode()
    ids_by_word = features.indices.fill_null(-1).to_numpy().reshape(len(forms), -1)
    ids_by_position = ids_by_word.take(words.indices.to_numpy(), axis=1)
    form_indices, positions = np.nonzero(ids_by_position >= 0)
    feature_ids, (text_by_position, _) = ids_by_position[
        form_indices, positions
    ], expand_run_lengths(value_lengths(word_lists))

    stems = feature_ids[form_indices > 0], positions[form_indices > 0]
    repeat_ids, repeat_positions = (
        stems if all_repeated else _find_nearby_repeats(*stems, text_by_position)
    )
    feature_names = features.dictionary
    return (
        pa.concat_arrays(
            [feature_names, pc.binary_join_element_wise(feature_names, "+", "")]
        ),
        text_by_position[np.append(positions, repeat_positions)],
        np.append(feature_ids, repeat_ids + len(feature_names)),
    )


def _find_nearby_repeats(
    stem_ids: np.ndarray, positions: np.ndarray, text_by_position: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and positions of stems that recur within `_REPEAT_WORDS` words in a text."""
    packed_keys = np.sort(stem_ids.astype(np.int64) << 32 | positions)
    stem_ids = packed_keys >> 32
    positions = packed_keys.astype(np.int32)
    is_repeat = (np.diff(packed_keys) <= _REPEAT_WORDS) & (
        np.diff(text_by_position[positions]) == 0
    )
    return stem_ids[1:][is_repeat], positions[1:][is_repeat]


def _distinct_per_text(
    text_indices: np.ndarray, feature_ids: np.ndarray, texts: int
) -> pa.Array:
    packed_keys = np.sort(text_indices << 32 | feature_ids)
    packed_keys = packed_keys[run_starts(packed_keys)]
    return to_list_array(
        packed_keys.astype(np.int32),
        offsets_from_lengths(np.bincount(packed_keys >> 32, minlength=texts)),
    )


def _to_sparse_rows(
    index_lists: pa.Array | pa.ChunkedArray, num_columns: int
) -> SparseRows:
    row_indices, _ = expand_run_lengths(value_lengths(index_lists))
    column_indices = pc.list_flatten(index_lists).to_numpy()
    return SparseRows(
        row_indices,
        column_indices,
        np.ones(len(row_indices)),
        (len(index_lists), num_columns),
    )
