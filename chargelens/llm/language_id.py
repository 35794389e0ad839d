"""Language identification using unigram models over the subword pieces of a public vocabulary.

Each language has its own probability for every piece. Rather than using a single tokenisation, a
text's likelihood is summed over all segmentations with the forward algorithm (Kudo, "Subword
regularization", 2018). Pieces do not cross word boundaries, so each distinct word is scored once
per task. The probabilities are fitted by expectation-maximisation, one Spark job per iteration.

Texts are also scored against a uniform background model. It accounts for unknown languages and
noise, which would otherwise be misclassified as the closest trained language.
"""

from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from chargelens.frames import create_small_dataframe
from chargelens.llm.arrays import (
    sizes_to_row_indices,
    struct_array,
    text_batches,
    text_slices,
)
from chargelens.llm.memory import releases_memory
from chargelens.llm.piece_lattice import Lattice, Pieces
from chargelens.llm.tables import broadcast_value, stored, text_bytes, make_text_udf
from chargelens.llm.words import LETTERS, WordCache, Words

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1000
ITERATIONS = 3
MIN_SCORE = 0.5
# Limits the size of the broadcast model, which takes four bytes per piece per language.
MAX_LANGUAGES = 512

# Texts sampled on top of twice the target size, keeping the chance of a shortfall below 1e-13.
_OVERSAMPLE_MARGIN = 64
# Prior odds that a text is in none of the trained languages.
_FOREIGN_ODDS = 0.001
# Weight of the distribution shared by all languages, so that foreign pieces favour none of them.
_SMOOTHING_WEIGHT = 0.05
# The forward algorithm takes one step per byte, so longer words are split.
_MAX_WORD_BYTES = 240
_SCORE_BATCH_BYTES = 2 << 20
# Per-task array size limits, in words (cache) or bytes (lattice) times the number of languages.
_SCORE_CACHE_SIZE = 4_000_000
_LATTICE_CELLS = 1 << 18


class LanguageModel(NamedTuple):
    """Unigram models. `log_probabilities` has one row per piece and one column per language."""

    pieces: Pieces
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def has_letter(text: Column) -> Column:
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def fit(
    labelled: DataFrame,
    rank_file: str | Path,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    iterations: int = ITERATIONS,
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`.

    Priors are estimated from all such rows. Piece probabilities are fitted on up to
    `sample_per_language` distinct, untruncated texts per language, sampled by hash.
    """
    pieces = Pieces.from_rank_file(rank_file)
    valid = labelled.select("lang", "text").filter(
        isnotnull("lang") & has_letter(col("text"))
    )
    language_stats = valid.groupBy("lang").agg(
        count("*"), count_distinct(xxhash64("text"))
    )
    counts = sorted(language_stats.limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    languages = [row[0] for row in counts]
    n_rows = np.array([row[1] for row in counts], float)
    n_texts = [(lang, n_distinct) for lang, _, n_distinct in counts]

    words = stored(
        _word_counts(_sample_per_language(valid, n_texts, sample_per_language)),
        "word_counts",
    )
    log_priors = np.log(n_rows / n_rows.sum())
    model = LanguageModel(
        pieces,
        languages,
        log_priors,
        _uniform_log_probabilities(pieces, len(languages)),
    )
    for _ in range(iterations):
        model = model._replace(
            log_probabilities=_smoothed_log_probabilities(
                _expected_counts(words, model)
            )
        )
    return model


def predict_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Return a struct of the full text's most likely `lang` and its posterior probability, `score`.

    Returns "und" with score 0 if the text is null or has no letters, or if the model has no
    languages. Text that fits no trained language gets the closest one with a score near 0. Ties
    are broken alphabetically.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    if not model.languages:
        return undetermined
    get_model = broadcast_value(spark, model)
    predict = make_text_udf(
        lambda: _make_predictor(get_model()),
        "lang string, score double",
        _SCORE_BATCH_BYTES,
    )
    return predict(text.cast("binary"), has_letter(text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose `text` is in one of `languages` (by default, any trained language)."""
    allowed_languages = model.languages if languages is None else languages
    prediction = predict_language(docs.sparkSession, col("text"), model)
    return docs.filter(
        prediction.lang.isin(allowed_languages) & (prediction.score >= min_score)
    )


def _words(texts: pa.Array) -> Words:
    return Words(texts, LETTERS, fold_case=True).split_longer_than(_MAX_WORD_BYTES)


def _uniform_log_probabilities(pieces: Pieces, n_models: int) -> np.ndarray:
    return np.full((len(pieces), n_models), -np.log(len(pieces)), np.float32)


def _make_predictor(model: LanguageModel) -> Callable[[pa.Array, pa.Array], pa.Array]:
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = np.append(model.log_priors, np.log(_FOREIGN_ODDS))
    log_probabilities = np.hstack(
        [model.log_probabilities, _uniform_log_probabilities(model.pieces, 1)]
    )
    word_cache = WordCache(_SCORE_CACHE_SIZE // max(len(labels), 4))
    word_scores = np.empty((len(labels), 0))

    def predict(texts: pa.Array, has_letters: pa.Array) -> pa.Array:
        nonlocal word_scores
        words = _words(texts)
        word_ids, n_cached, new_words = word_cache.number(words.strings())
        new_scores = [
            Lattice(new_words[rows], model.pieces).log_likelihoods(log_probabilities).T
            for rows in text_slices(new_words, _LATTICE_CELLS // len(labels))
        ]
        word_scores = np.hstack(
            [word_scores[:, :n_cached], *new_scores], dtype=np.float32
        )

        text_idx = sizes_to_row_indices(words.counts)
        log_likelihoods = [
            np.bincount(text_idx, scores[word_ids], len(texts))
            for scores in word_scores
        ]
        log_joint = np.column_stack(log_likelihoods) + log_priors
        language_scores = log_joint[:, :-1]
        posterior = np.exp(
            language_scores.max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
        )
        is_valid = has_letters.to_numpy(zero_copy_only=False)
        label_idx = np.where(
            is_valid, language_scores.argmax(axis=1), len(model.languages)
        )
        return struct_array(
            lang=labels.take(label_idx), score=np.where(is_valid, posterior, 0.0)
        )

    return predict


def _sample_per_language(
    docs: DataFrame, n_texts: list[tuple[str, int]], size: int
) -> DataFrame:
    """Sample up to `size` distinct texts per `language` index, shuffling about twice that many.

    Duplicates hash to the same value, so the sampling rate is based on each language's distinct
    text count.
    """
    oversample_size = 2 * size + _OVERSAMPLE_MARGIN
    rates = [
        (lang, idx, oversample_size / n_distinct)
        for idx, (lang, n_distinct) in enumerate(n_texts)
    ]
    rates = create_small_dataframe(
        docs.sparkSession, rates, "lang string, language long, rate double"
    )
    hash_fraction = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    sampled = docs.join(broadcast(rates), "lang").filter(hash_fraction < col("rate"))
    row_number = F.row_number().over(
        Window.partitionBy("language").orderBy(hash_fraction)
    )
    deduplicated = sampled.select("language", text_bytes()).distinct()
    return (
        deduplicated.withColumn("place", row_number)
        .filter(col("place") <= size)
        .drop("place")
    )


def _word_counts(sample: DataFrame) -> DataFrame:
    @releases_memory
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words = _words(batch["text"])
            language = np.repeat(batch["language"].to_numpy(), words.counts)
            table = pa.table(
                {"language": language, "text": words.strings().cast(pa.binary())}
            )
            grouped = table.group_by(["language", "text"], use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    n_partitions = sample.sparkSession.sparkContext.defaultParallelism
    return (
        sample.mapInArrow(count_words, "language long, text binary, count_all long")
        .repartition(n_partitions, "text")
        .groupBy("language", "text")
        .agg(F.sum("count_all").alias("occurrences"))
    )


def _expected_counts(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute expected piece counts (the E-step), collecting at most one row per piece and language."""
    get_model = broadcast_value(words.sparkSession, model)

    @releases_memory
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pieces, _, _, log_probabilities = get_model()
        for batch in text_batches(batches, _LATTICE_CELLS):
            languages = batch["language"].to_numpy()
            for language in np.unique(languages):
                language_batch = batch.filter(languages == language)
                counts = Lattice(
                    language_batch["text"].cast(pa.large_binary()), pieces
                ).expected_counts(
                    log_probabilities[:, language],
                    language_batch["occurrences"].to_numpy(),
                )
                piece_ids = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "piece": piece_ids,
                        "language": np.full_like(piece_ids, language),
                        "n": counts[piece_ids],
                    }
                )

    partial_counts = words.mapInArrow(
        compute_partial_counts, "piece long, language long, n double"
    )
    piece, language, total = (
        partial_counts.groupBy("piece", "language").sum("n").toArrow().columns
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts[piece.to_numpy(), language.to_numpy()] = total.to_numpy()
    return counts


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    pooled = probs.sum(axis=1, keepdims=True) + 1 / len(counts)
    return np.log(
        (1 - _SMOOTHING_WEIGHT) * probs + _SMOOTHING_WEIGHT * pooled / pooled.sum(),
        dtype="f4",
    )
