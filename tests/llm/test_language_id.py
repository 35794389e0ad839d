import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from chargelens.llm import language_id, queries
from chargelens.llm.piece_lattice import Lattice, Pieces
from chargelens.llm.tokenizing import vocabulary_file
from tests.llm.corpora import (
    collect_multiset,
    documents,
    read_sample_rows,
    table,
    with_clashing_columns,
)

# Two synthetic languages for testing.
SYLLABLES = {"ka": ["ka", "ti", "mu", "ra"], "zö": ["zö", "sch", "ne", "ra"]}


def generate_text(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def fit_model(spark, rows, **fit_kwargs) -> language_id.LanguageModel:
    labelled_df = table(spark, rows, "lang string, text string")
    return language_id.fit(
        labelled_df, vocabulary_file(queries.LANGUAGE_PIECES), **fit_kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [
        (lang, generate_text(rng, lang, 30)) for lang in SYLLABLES for _ in range(40)
    ]
    edge_cases = [
        (None, "unlabelled"),
        ("none", None),
        ("digits", "123"),
        *[rows[0]] * 20,
    ]
    return fit_model(spark, rows + edge_cases, sample_per_language=10)


def test_lattice_sums_over_all_segmentations():
    pieces = Pieces([b" a", b"ab", b"aba", b"bab", b"bb", b" abab", b"abbab"])
    log_probs = np.log(np.random.default_rng(0).random((len(pieces), 2)))

    def list_segmentations(suffix: bytes) -> list[list[int]]:
        prefixes = [
            (n, piece)
            for n, piece in enumerate(pieces.pieces)
            if suffix.startswith(piece)
        ]
        return [
            [n, *tail]
            for n, piece in prefixes
            for tail in list_segmentations(suffix[len(piece) :])
        ] or [[]]

    words = [b"ababbab", b"a", b"bbbb", b"\xc3\xa9ab"]
    weights = np.array([1, 5, 2, 3])
    likelihoods, counts = [], np.zeros(len(pieces))
    for word, weight in zip(words, weights):
        probs = np.array(
            [
                np.exp(log_probs[piece_ids].sum(axis=0))
                for piece_ids in list_segmentations(b" " + word)
            ]
        )
        likelihoods.append(probs.sum(axis=0))
        for piece_ids, prob in zip(list_segmentations(b" " + word), probs[:, 0]):
            np.add.at(counts, piece_ids, weight * prob / likelihoods[-1][0])

    lattice = Lattice(pa.array(words, pa.large_binary()), pieces)
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(log_probs[:, 0], weights) == pytest.approx(counts)


def test_predicts_language_and_score_for_long_and_edge_case_texts(spark, model):
    rng = random.Random(9)
    expected = {
        generate_text(rng, "ka", 3).upper(): "ka",
        generate_text(rng, "ka", 2000) + " " + generate_text(rng, "zö", 20_000): "zö",
        "kati" * 3000: "ka",
        None: "und",
        "": "und",
        "12 … ☃ !": "und",
    }
    docs = documents(spark, enumerate(expected))
    predictions = docs.select(
        "text", language_id.predict_language(spark, col("text"), model)
    ).collect()
    assert model.languages == ["ka", "zö"]
    assert {text: lang for text, (lang, _) in predictions} == expected
    assert all(
        score == 0 if lang == "und" else 0.99 < score <= 1
        for _, (lang, score) in predictions
    )


def test_filter_preserves_rows_in_requested_languages(spark, model):
    rows = [(1, "katimu"), (1, "katimu"), (None, "zöschne"), (3, None), (4, "42")]
    docs = with_clashing_columns(documents(spark, rows))
    assert collect_multiset(
        language_id.filter_by_language(docs, model)
    ) == collect_multiset(docs.filter("text > 'a'"))
    filtered_df = language_id.filter_by_language(docs, model, languages=["zö"])
    assert collect_multiset(filtered_df, "doc_id", "text") == Counter(rows[2:3])


def test_rejects_unknown_languages_and_noise(spark, model):
    unknown_texts = [
        "Это совсем другой язык",
        "这是一段中文文本",
        "Quite another language",
        "xq zvk qqj wxz",
    ]
    docs = documents(spark, enumerate(unknown_texts))
    predictions = docs.select(
        language_id.predict_language(spark, col("text"), model)
    ).collect()
    assert all(
        lang in model.languages and 0 <= score < 0.01
        for ((lang, score),) in predictions
    )
    assert language_id.filter_by_language(docs, model).count() == 0


def test_foreign_quotation_does_not_change_predicted_language(spark, model):
    text = generate_text(random.Random(10), "ka", 20) + " «Это совсем другой язык»"
    assert (
        language_id.filter_by_language(
            documents(spark, [(1, text)]), model, 0.99, ["ka"]
        ).count()
        == 1
    )


@pytest.mark.parametrize("size", [10, 50])
def test_duplicate_training_rows_affect_only_priors(spark, size):
    rng = random.Random(11)
    rows = [
        (lang, generate_text(rng, lang, 30)) for lang in SYLLABLES for _ in range(30)
    ]
    rows += [("zö", "nenene")]
    baseline_model, model_with_duplicates = (
        fit_model(spark, training_rows, sample_per_language=size, iterations=1)
        for training_rows in (rows, rows + rows[-1:] * 20_000)
    )
    assert np.allclose(
        model_with_duplicates.log_probabilities, baseline_model.log_probabilities
    )
    assert np.exp(model_with_duplicates.log_priors) == pytest.approx(
        np.array([30, 20_031]) / 20_061
    )
    unseen_docs = documents(
        spark, [(n, generate_text(rng, "zö", 30)) for n in range(5)]
    )
    assert (
        language_id.filter_by_language(
            unseen_docs, model_with_duplicates, languages=["zö"]
        ).count()
        == 5
    )


def test_small_sample_reaches_requested_size_for_every_language(spark):
    text_counts = [(f"l{lang_idx}", 200) for lang_idx in range(40)]
    rows = [
        (lang, f"{lang} text {n}")
        for lang, n_distinct in text_counts
        for n in range(n_distinct)
    ]
    sample = language_id._sample_per_language(
        table(spark, rows, "lang string, text string"), text_counts, 2
    )
    assert collect_multiset(sample, "language") == {
        (lang_idx,): 2 for lang_idx in range(40)
    }


def test_tie_resolves_to_first_language(spark):
    tied_model = fit_model(
        spark, [("b", "same text"), ("a", "same text")], iterations=1
    )
    prediction = language_id.predict_language(spark, lit("same text"), tied_model)
    ((lang, score),) = spark.range(1).select(prediction).first()
    assert lang == "a" and math.isclose(score, 0.5)


def test_model_without_training_data_identifies_no_language(spark):
    assert (
        language_id.filter_by_language(
            documents(spark, [(1, "text")]), fit_model(spark, [])
        ).count()
        == 0
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_folder):
    labels = dict(read_sample_rows(sample_folder, "documents", "doc_id", "lang"))
    predictions = queries.language_predictions(spark, sample_folder).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and len(is_correct) > len(labels) / 4
    assert sum(is_correct) / len(is_correct) > 0.98
