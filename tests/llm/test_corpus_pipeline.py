import random

import pytest

import corpus_pipeline
from chargelens.llm.tables import stored
from tests.llm.corpora import table, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def generate_text(rng: random.Random, n_words: int = 100) -> str:
    return " ".join(
        "".join(rng.choices(["ka", "ti", "mu", "ra"], k=4)) for _ in range(n_words)
    )


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = table(
        spark, [(1, generate_text(random.Random(0), 12))], "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, folder):
    rng = random.Random(1)
    rows = [(n, generate_text(rng), "en", f"src{n % 2}") for n in range(40)]
    rows += [
        (None, generate_text(rng), None, None),
        (40, generate_text(rng, 5000), "en", "src4"),
    ]
    clean_ids = {row[0] for row in rows}
    rows += [
        (50, None, "en", "src0"),
        (51, "", None, None),
        (52, "123 !", "en", "src0"),
    ]
    rows += [(53, "Это совсем другой язык", None, "src0")]
    rows += [
        rows[0],
        (60, rows[1][1], "en", "src0"),
        (61, rows[2][1] + " kaka", "en", "src0"),
    ]
    rows += [
        (
            70,
            generate_text(rng) + ". " + generate_text(random.Random(0), 10),
            "en",
            "src0",
        )
    ]
    docs = input_docs = with_clashing_columns(table(spark, rows, DOCUMENT_SCHEMA))

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = stored(stage(spark, docs, folder), name)
        ids_by_stage[name] = [row.doc_id for row in docs.collect()]

    assert set(ids_by_stage["language_id"]) == clean_ids | {60, 61, 70}
    assert set(ids_by_stage["near_duplicates"]) == clean_ids | {70}
    assert sorted(ids_by_stage["decontamination"], key=str) == sorted(
        clean_ids, key=str
    )
    assert set() < set(ids_by_stage["mixing"]) <= clean_ids
    assert sorted(ids_by_stage["token_output"], key=str) == sorted(
        set(ids_by_stage["mixing"]), key=str
    )


def test_language_filter_keeps_prose_in_unlabelled_corpus(spark, folder):
    texts = [generate_text(random.Random(3)), "123 !", None]
    rows = [(n, text, None, "src0") for n, text in enumerate(texts)]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, table(spark, rows, DOCUMENT_SCHEMA), folder
    )
    assert filtered_df.collect() == rows[:1]


def test_mixing_downsamples_overrepresented_source(spark, folder):
    text = generate_text(random.Random(2))
    rows = [(n, text, "en", "src0" if n < 95 else "src1") for n in range(100)]
    mixed_df = corpus_pipeline.mix_sources(
        spark, table(spark, rows, DOCUMENT_SCHEMA), folder
    )
    assert dict(mixed_df.groupBy("source").count().collect()) == {"src0": 75, "src1": 5}


def test_pipeline_handles_empty_corpus(spark, folder):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    tokens = corpus_pipeline.run(spark, folder)
    assert (tokens.columns, tokens.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
