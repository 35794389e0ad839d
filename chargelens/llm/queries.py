"""Queries that apply the operators to full tables. Each takes a SparkSession and an input directory."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from chargelens.frames import create_small_dataframe
from chargelens.llm import (
    chats,
    decontamination,
    jaccard_join,
    language_id,
    page_templates,
    repeated_passages,
    token_files,
    url_rules,
    vector_search,
)
from chargelens.llm.mixing import MixtureLevel, Mixture, MixtureConfig, lookup
from chargelens.llm.tokenizing import token_count, vocabulary_file
from chargelens.operators.partitions import repartition_if_small
from chargelens.storage.scratch import scratch_path

TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"

# URL filtering rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Mixture hierarchy. Unlisted sources map to "web"; language and source weights default to 1.
SOURCE_DOMAINS = {
    "src1": "science",
    "src2": "science",
    "src3": "science",
    "src4": "books",
    "src5": "books",
    "src6": "news",
    "src7": "news",
    "src8": "news",
}
DOMAIN_WEIGHTS = {"web": 60, "science": 20, "books": 10, "news": 10}
LANGUAGE_WEIGHTS = {"en": 50, "de": 20, "fr": 15, "es": 15}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, input_dir, "documents"), "doc_id")


def token_digests(docs: DataFrame, tokens_dir: str | None = None) -> DataFrame:
    """Write token files, then read them back to get each document's offset, length and checksum."""
    spark = docs.sparkSession
    output_dir = tokens_dir or scratch_path(spark, "tokens")
    token_files.write_tokens(docs, output_dir, vocabulary_file(TOKENIZER))
    return token_files.read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def build_source_mixture(docs: DataFrame, share: float, max_epochs: int) -> Mixture:
    """Build a mixture by domain, language and source, sized at `share` times the total tokens."""
    domain = coalesce(lookup(SOURCE_DOMAINS, col("source")), lit("web"))
    levels = [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS),
        MixtureLevel("source"),
    ]
    n_tokens = token_count(docs.sparkSession, col("text"), vocabulary_file(TOKENIZER))
    return Mixture(
        docs, MixtureConfig(levels, share=share, max_epochs=max_epochs), n_tokens
    )


def is_held_out() -> Column:
    """Flag the third of the documents held out from training the language ID model."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def compressed_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum in the grammar-compressed token files."""
    return token_digests(read_table(spark, input_dir, "documents"))


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's host, path and longest matching rule, and whether the page is allowed."""
    rules = create_small_dataframe(spark, URL_RULES, url_rules.RULE_SCHEMA)
    return url_rules.classify_urls(read_table(spark, input_dir, "pages"), rules)


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    return jaccard_join.cluster_near_duplicates(
        read_documents(spark, input_dir), 4, Fraction(85, 100)
    )


def formatted_chats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render conversations with their training spans, dropping prefixes of longer conversations."""
    return chats.format_chats(read_table(spark, input_dir, "conversations"))


def mixture_draws(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample a mixture as large as the corpus, drawing each document at most three times."""
    draws = build_source_mixture(
        read_documents(spark, input_dir), share=1.0, max_epochs=3
    ).draws()
    level_cols = (
        col("path")[i].alias(name)
        for i, name in enumerate(("domain", "lang", "source"))
    )
    return draws.select("doc_id", *level_cols, "epoch", "n_tokens", "n_taken")


def passage_removals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and the remaining text's hash."""
    docs = read_documents(spark, input_dir)
    deduplicated = repeated_passages.remove_repeated_passages(docs, keep_layout=False)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's article as plain text."""
    texts = page_templates.extract_main_text(
        repartition_if_small(read_table(spark, input_dir, "pages"), "page_id")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted without the held-out documents."""
    docs = read_documents(spark, input_dir)
    model = language_id.fit(
        docs.filter(~is_held_out()), vocabulary_file(LANGUAGE_PIECES)
    )
    prediction = language_id.predict_language(spark, col("text"), model)
    return docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        prediction.lang.alias("lang_pred"),
        prediction.score.alias("score"),
    )


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, input_dir, "embeddings")
    index = vector_search.build_index(embeddings)
    return vector_search.nearest(index, embeddings.filter("vec_id % 20 = 0"))


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a hash of the matched item ids."""
    benchmark = read_table(spark, input_dir, "benchmark")
    return decontamination.find_benchmark_hits(
        read_documents(spark, input_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
