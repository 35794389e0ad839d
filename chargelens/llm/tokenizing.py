"""Batch tokenization using a vocabulary file from the `tokenizers` library."""

import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chargelens.llm.arrays import (
    sizes_to_offsets,
    split_bytes,
    concat_ranges,
    unpack_strings,
    text_slices,
)
from chargelens.llm.tables import make_text_udf
from chargelens.llm.words import WordCache, build_byte_table

ENCODE_BATCH_BYTES = 2 << 20
# The per-task cache uses about 100 bytes per word. Evicted words are simply re-encoded.
REMEMBERED_WORDS = 250_000

_WORDS_PER_STRING = 128
_BYTES_PER_CALL = 1 << 16
# Pairs of adjacent byte classes that the byte-level pre-tokenizer always splits. The first excludes
# ASCII whitespace, control characters and the last byte of any Unicode whitespace character.
_TOKEN_BOUNDARY_RULES = [
    (
        build_byte_table(rb"[^\x00-\x20\x80-\x8e\x9f\xa0\xa8\xa9\xaf]"),
        build_byte_table(rb"[ \n]"),
    ),
    (build_byte_table(rb"[A-Za-z]"), build_byte_table(rb"[^A-Za-z\x80-\xff]")),
]
# A plain word is a space followed by Latin letters, which the pre-tokenizer never splits. The
# cross-word pattern matches tokens that would span two such words.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏ]+$"
_CROSS_WORD_PATTERN = re.compile("[^Ġ]Ġ")


def vocabulary_file(name: str, directory: str | None = None) -> Path:
    """Return the path to `name` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def _find_safe_boundaries(data: bytes) -> np.ndarray:
    """Return a mask over byte offsets, end included, that is true where no token can cross."""
    is_boundary = np.zeros(len(data) + 1, bool)
    # Characters from U+00C0 to U+00FF (lead byte 0xC3) are never whitespace either.
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary[2:-1] = (byte_values[:-2] == 0xC3) & (byte_values[2:] == ord(" "))
    for byte_tables in _TOKEN_BOUNDARY_RULES:
        left_matches, right_matches = (
            np.frombuffer(data.translate(table), bool) for table in byte_tables
        )
        is_boundary[1:-1] |= left_matches[:-1] & right_matches[1:]
    return is_boundary


class Encoder:
    """Produce the same ids as `tokenizers` does for full texts, without adding special tokens.

    Byte-level vocabularies never merge across word boundaries, so for those each distinct word is
    encoded once per task and cached. Special token strings are treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        tokens = [
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(tokenizer.get_vocab_size())
        ]
        self._token_bytes = np.array([len(token) for token in tokens])
        self._joining_ids = [
            token_id
            for token_id, token in enumerate(tokens)
            if _CROSS_WORD_PATTERN.search(token)
        ]
        self._seen = WordCache(REMEMBERED_WORDS)
        self._word_bounds = np.zeros(1, np.int64)
        self._word_ids = np.empty(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count (0 for null) and the concatenated token ids."""
        if not (self._by_word and _is_utf8(texts)):
            return self._from_library(texts)
        word_indices, text_offsets = self._numbered_words(texts)
        starts = self._word_bounds.take(word_indices)
        sizes = self._word_bounds.take(word_indices + 1) - starts
        return (
            np.diff(sizes_to_offsets(sizes)[text_offsets]),
            self._word_ids[concat_ranges(starts, sizes)],
        )

    def _from_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sizes, ids = [], [np.empty(0, np.uint32)]
        for row_slice in text_slices(texts, _BYTES_PER_CALL):
            strings = [
                (text or b"").decode(errors="replace")
                for text in texts[row_slice].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            sizes += map(len, encodings)
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
        return np.array(sizes, np.int64), np.concatenate(ids)

    def _numbered_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_offsets, data = unpack_strings(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        word_indices, n_cached, new_words = self._seen.number(
            split_bytes(word_offsets, data)
        )
        self._learn(new_words, n_cached)
        # The NumPy steps that follow cannot reuse memory retained by Arrow's allocator.
        pa.default_memory_pool().release_unused()
        return word_indices, np.searchsorted(word_offsets, text_offsets)

    def _learn(self, words: pa.Array, n_cached: int) -> None:
        """Encode and cache new words. Plain words skip the pre-tokenizer's expensive regex."""
        is_plain = pc.match_substring_regex(
            words.cast(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain_sizes, plain_ids = self._encode_words(
            words.filter(is_plain), use_pattern=False
        )
        if np.isin(plain_ids, self._joining_ids).any():
            plain_sizes, plain_ids = self._encode_words(
                words.filter(is_plain), use_pattern=True
            )
        other_sizes, other_ids = self._encode_words(
            words.filter(~is_plain), use_pattern=True
        )

        sizes = _interleave(is_plain, plain_sizes, other_sizes)
        ids = _interleave(np.repeat(is_plain, sizes), plain_ids, other_ids)
        n_cached_ids = self._word_bounds[n_cached]
        self._word_bounds = np.append(
            self._word_bounds[:n_cached], n_cached_ids + sizes_to_offsets(sizes)
        )
        self._word_ids = np.append(self._word_ids[:n_cached_ids], ids)

    def _encode_words(
        self, words: pa.Array, use_pattern: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, but concatenate words wherever the tokenizer will split them again."""
        self._tokenizer.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=use_pattern
        )
        offsets, data = unpack_strings(words)
        should_split = ~_find_safe_boundaries(data)[offsets]
        should_split[::_WORDS_PER_STRING] = True
        _, ids = self._from_library(split_bytes(offsets[should_split], data))
        self._tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
        return (
            np.diff(np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)),
            ids,
        )


def _interleave(mask: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    merged = np.empty(len(mask), first.dtype)
    merged[mask], merged[~mask] = first, second
    return merged


def _is_utf8(texts: pa.Array) -> bool:
    try:
        texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return False
    return True


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | Path
) -> Callable[[], Encoder]:
    """Broadcast a fixed-size vocabulary file and return an encoder factory for tasks to call."""
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return lambda: Encoder(tokenizer_json.value)


def token_count(
    spark: SparkSession, text: Column, tokenizer_file: str | Path
) -> Column:
    """Count the tokens in each full text, returning 0 for null."""
    encoder_factory = broadcast_encoder(spark, tokenizer_file)

    def make_token_counter() -> Callable[[pa.Array], pa.Array]:
        encoder = encoder_factory()
        return lambda texts: pa.array(encoder.encode(texts)[0])

    return make_text_udf(make_token_counter, "long", ENCODE_BATCH_BYTES)(
        text.cast("binary")
    )
