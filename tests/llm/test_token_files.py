import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chargelens.llm import queries, token_files, tokenizing
from chargelens.llm.pair_grammar import compress
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_sample_rows,
    with_clashing_columns,
)

# Covers every special case in the byte-level pre-tokenizer and every kind of whitespace.
TEXT_FRAGMENTS = [
    *"ab1.' \n\t\r\x0b\x1c\x85\xa0ßà中🙂",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += map(
    chr,
    [0x1680, 0x180E, 0x2003, 0x200A, 0x200B, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
)


def load_reference_tokenizer(name: str = queries.TOKENIZER) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(tokenizing.vocabulary_file(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_texts(tokenizer: Tokenizer, texts: list[str | None]) -> list[list[int]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    tokenizer = load_reference_tokenizer(name)
    encoder = tokenizing.Encoder(tokenizing.vocabulary_file(name).read_text())

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        token_counts, ids = encoder.encode(
            pa.array(texts, pa.string()).cast(pa.binary())
        )
        expected = encode_texts(tokenizer, texts)
        assert (token_counts.tolist(), ids.tolist()) == (
            list(map(len, expected)),
            sum(expected, []),
        )

    assert_matches_reference()
    # Synthetic input with deliberately invalid UTF-8.
    assert [encoder.encode(pa.array([b"a \xff"]))[1].tolist()] == encode_texts(
        tokenizer, ["a \ufffd"]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=60), st.integers(1, 40), st.data()
)
def test_grammar_expands_any_range_to_original_ids(pattern, repeats, data):
    noise = np.random.default_rng(repeats).integers(0, 70_000, 20 * repeats)
    ids = np.concatenate([pattern * repeats, noise, pattern]).astype(np.uint32)
    grammar = compress(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("period", [1, 2, 500])
def test_periodic_input_compresses_to_small_grammar(period):
    grammar = compress(np.arange(100_000) % period)
    assert len(grammar.sequence) + 2 * len(grammar.left) < 100 + 3 * period


def test_edge_case_rows_round_trip_in_order_and_support_span_reads(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n - 20, " ".join(generate_words(rng, rng.randrange(200)))) for n in range(60)
    ]
    rows += [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        rows[3],
        rows[3],
    ]
    rows = [(None, "no id"), *sorted(rows, key=lambda row: row[0])]
    docs_df = with_clashing_columns(documents(spark, rng.sample(rows, len(rows))))
    tokenizer_file = tokenizing.vocabulary_file(queries.TOKENIZER)
    token_files.write_tokens(docs_df, str(tmp_path), tokenizer_file, shard_tokens=1000)

    expected = [
        [*ids, 2]
        for ids in encode_texts(load_reference_tokenizer(), [text for _, text in rows])
    ]
    actual = token_files.read_documents(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [*map(len, expected)]
    ).tolist()

    token_stream = sum(expected, [])
    for start, stop in [
        (777, 5555),
        (len(token_stream) - 1, len(token_stream) + 9),
        (10**9, 10**9 + 1),
    ]:
        chunks = sorted(
            token_files.read_span(spark, str(tmp_path), start, stop).collect()
        )
        assert sum((chunk.ids for chunk in chunks), []) == token_stream[start:stop]


def test_empty_input_returns_no_tokens(spark):
    assert queries.token_digests(documents(spark, [])).collect() == []


def test_compressed_tokens_returns_digest_for_each_sample_document(
    spark, sample_folder
):
    doc_ids, texts = zip(
        *sorted(read_sample_rows(sample_folder, "documents", "doc_id", "text"))
    )
    expected, start = [], 0
    for doc_id, ids in zip(doc_ids, encode_texts(load_reference_tokenizer(), texts)):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert (
        sorted(map(tuple, queries.compressed_tokens(spark, sample_folder).collect()))
        == expected
    )
