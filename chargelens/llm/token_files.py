"""Read and write token ids as grammar-compressed shards that support random access.

A token directory contains two Parquet tables, so it works on any file system Spark can write to
and is committed like any other output:

- `shards`: one row per shard of whole documents, with their ids and sizes and the shard's rules,
  expansion lengths and remaining sequence. Each array is stored as four byte planes: the least
  significant byte of every value, then the second byte, up to the fourth.
- `parts`: one row per shard file, with its `part` number, token count and global token offset.
  It is written last, so its presence marks the directory as complete.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id, xxhash64

from chargelens.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    split_bytes,
    list_array,
    text_batches,
)
from chargelens.llm.memory import releases_memory
from chargelens.llm.pair_grammar import Grammar, compress
from chargelens.llm.tables import WRITE_SETTINGS, text_bytes
from chargelens.llm.tokenizing import ENCODE_BATCH_BYTES, broadcast_encoder
from chargelens.operators.joins import broadcast_if_small
from chargelens.session import while_set

END_ID = 2
SHARD_TOKENS = 1 << 20
PART_TEXT_BYTES = 128 << 20

_GRAMMAR_ARRAYS = ("left", "right", "lengths", "sequence", "marks")
_SHARD_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_sizes array<long>, "
    "first_rule long, " + ", ".join(f"{name} binary" for name in _GRAMMAR_ARRAYS)
)
_PART_SCHEMA = "part int, part_start long, part_tokens long"
# Rows are about a megabyte each, so row groups are kept small and their size is checked often.
_SHARD_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def write_tokens(
    docs: DataFrame,
    token_dir: str,
    tokenizer_file: str | Path,
    eos_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each full `text`, append `eos_id` and write the ids in ascending `doc_id` order.

    A null or empty text yields only the EOS token. Every row is written: null ids sort first, and
    ties are broken by text hash. A document longer than `shard_tokens` gets its own shard. Empty
    input produces an empty dataset. `token_dir` must not already contain tokens.
    """
    spark = docs.sparkSession
    encoder_factory = broadcast_encoder(spark, tokenizer_file)

    @releases_memory
    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens_written = None, 0
        for batch in text_batches(batches, ENCODE_BATCH_BYTES):
            encoder = encoder or encoder_factory()
            sizes, ids = encoder.encode(batch["text"])
            sizes, ids = sizes + 1, np.insert(ids, np.cumsum(sizes), eos_id)
            offsets = sizes_to_offsets(sizes)
            for row_slice in bounded_slices(sizes, shard_tokens):
                shard_ids = ids[offsets[row_slice.start] : offsets[row_slice.stop]]
                yield _build_shard_row(
                    batch[row_slice],
                    sizes[row_slice],
                    tokens_written,
                    compress(shard_ids),
                )
                tokens_written += len(shard_ids)

    texts = docs.select(col("doc_id").cast("long"), text_bytes())
    sort_keys = (col("doc_id"), col("text_hash"))
    shards = (
        texts.withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(_choose_part_count(texts), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(to_shards, _SHARD_SCHEMA)
    )
    with while_set(spark, WRITE_SETTINGS):
        shards.write.options(**_SHARD_OPTIONS).parquet(f"{token_dir}/shards")
    part_sizes = (
        _read_shards(spark, token_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - col("part_tokens")
    part_sizes.select(
        "part", part_start.alias("part_start"), "part_tokens"
    ).write.parquet(f"{token_dir}/parts")


def read_documents(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32)."""

    @releases_memory
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                sizes = shard["doc_sizes"].values.to_numpy()
                offsets = sizes_to_offsets(sizes)
                ids = (
                    _load_grammar(shard)
                    .expand(0, offsets[-1])
                    .astype("<u4", copy=False)
                )
                yield pa.record_batch(
                    {
                        "doc_id": shard["doc_ids"].values,
                        "start": shard["start"].as_py() + offsets[:-1],
                        "n_tokens": sizes,
                        "ids": split_bytes(4 * offsets, ids.tobytes()).cast(
                            pa.binary()
                        ),
                    }
                )

    shards = _with_global_offsets(
        _read_shards(spark, token_dir), _read_parts(spark, token_dir)
    )
    return shards.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_span(spark: SparkSession, token_dir: str, start: int, stop: int) -> DataFrame:
    """Read the token range `[start, stop)` as one row of `start` and `ids` per overlapping shard.

    Other parts are pruned using Parquet statistics, and within a shard only the rules that
    overlap the span are expanded. Positions past the end are ignored.
    """

    @releases_memory
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                offset = shard["start"].as_py()
                size = shard["n_tokens"].as_py()
                local_start = max(start - offset, 0)
                ids = _load_grammar(shard).expand(local_start, min(stop - offset, size))
                yield pa.record_batch(
                    {"start": [offset + local_start], "ids": [ids.astype(np.int64)]}
                )

    def filter_overlapping(df: DataFrame, start_col: str, size_col: str) -> DataFrame:
        return df.filter(
            f"greatest({start_col}, {start:d}) < least({start_col} + {size_col}, {stop:d})"
        )

    parts = filter_overlapping(
        _read_parts(spark, token_dir), "part_start", "part_tokens"
    )
    min_part, max_part = parts.agg(F.min("part"), F.max("part")).first()
    shards = _with_global_offsets(
        _read_shards(spark, token_dir).filter(col("part").between(min_part, max_part)),
        parts,
    )
    overlapping_shards = filter_overlapping(shards, "start", "n_tokens")
    return overlapping_shards.mapInArrow(decode, "start long, ids array<long>")


def _choose_part_count(texts: DataFrame) -> int:
    """Choose a partition count that keeps parts small and is a multiple of the parallelism."""
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 1
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return parallelism * math.ceil(total_bytes / (parallelism * PART_TEXT_BYTES))


def _read_shards(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{token_dir}/shards")


def _read_parts(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(_PART_SCHEMA).parquet(f"{token_dir}/parts")


def _with_global_offsets(shards: DataFrame, parts: DataFrame) -> DataFrame:
    joined = shards.join(broadcast_if_small(parts), "part")
    return joined.withColumn("start", col("part_start") + col("start_in_part"))


def _build_shard_row(
    docs: pa.RecordBatch, sizes: np.ndarray, start: int, grammar: Grammar
) -> pa.RecordBatch:
    def encode_byte_planes(values: np.ndarray) -> bytes:
        return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()

    return pa.record_batch(
        {
            "part": docs["part"][:1],
            "start_in_part": [start],
            "n_tokens": [int(sizes.sum())],
            "doc_ids": list_array(np.array([0, len(docs)]), docs["doc_id"]),
            "doc_sizes": [sizes],
            "first_rule": [grammar.first_rule],
            **{
                name: [encode_byte_planes(getattr(grammar, name))]
                for name in _GRAMMAR_ARRAYS
            },
        }
    )


def _load_grammar(shard: pa.StructScalar) -> Grammar:
    def decode_byte_planes(name: str) -> np.ndarray:
        planes = np.frombuffer(shard[name].as_py(), np.uint8).reshape(4, -1)
        return sum(
            plane.astype(np.int64) << 8 * index for index, plane in enumerate(planes)
        )

    return Grammar(
        shard["first_rule"].as_py(), *map(decode_byte_planes, _GRAMMAR_ARRAYS)
    )
