"""Five-stage pipeline that converts raw documents into compressed training tokens.

Each stage takes the session, the previous stage's output and the input table directory. All but
the last return document rows with every column preserved. See each operator's docstring for how it
handles nulls, empty texts and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chargelens.llm import decontamination, jaccard_join, language_id, queries
from chargelens.llm.tables import stored
from chargelens.llm.tokenizing import vocabulary_file

MIX_SHARE = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled texts and keep documents in those languages.

    Null texts and texts without letters are always dropped. If no text is labelled, there are no
    languages to match, so all other documents are kept.
    """
    model = language_id.fit(docs, vocabulary_file(queries.LANGUAGE_PIECES))
    if not model.languages:
        return docs.filter(language_id.has_letter(col("text")))
    return language_id.filter_by_language(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of near-duplicate texts.

    Uses a Jaccard similarity threshold of 0.8 on 5-word shingles.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a 10-word n-gram of a benchmark item, or all of a shorter item."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens, matching target source weights as closely as one epoch allows."""
    return queries.build_source_mixture(docs, MIX_SHARE, max_epochs=1).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokens_folder: str | None = None
) -> DataFrame:
    """Write the token files and read them back to return each document's position and checksum."""
    return queries.token_digests(docs, tokens_folder)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, tokens_folder: str | None = None
) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage.

    Without `tokens_folder`, token files go to scratch space and are deleted on application exit.
    """
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        options = {"tokens_folder": tokens_folder} if stage is write_tokens else {}
        docs = stored(stage(spark, docs, sf_dir, **options), name)
    return docs
