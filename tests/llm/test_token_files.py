"""Tests for range coder round trips, token file parity with the tokenizer, and detection of deliberate corruption."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewarden.llm import jobs, range_coder
from tablewarden.llm.token_files import (
    CorruptBlockError,
    CachingEncoder,
    read_token_files,
    unpack_block,
    write_token_files,
)
from tests.comparing import sort_rows, collect_sorted
from tests.llm.made_up import edge_case_documents, table

# Whitespace variants, characters that Unicode normalisation composes, decomposes or reorders, and a special token.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\x1c\x85\xa0\u2000aΣİ7.\u0301\u0323\u0344\u0f73\u0958\u1100\u1161",
    " ",
    "'s",
    "<|endoftext|>",
]


def coded_bits_per_id(ids, n_symbols):
    payload = range_coder.encode(ids, n_symbols)
    assert np.array_equal(range_coder.decode(payload, len(ids), n_symbols), ids)
    return 8 * len(payload) / len(ids)


def encode_documents(documents, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in documents
    ]


@settings(deadline=None, max_examples=30)
@given(
    st.integers(0, 2**32),
    st.integers(1, 5000),
    st.sampled_from([1, 2, 300, 49_408, range_coder.MAX_SYMBOLS]),
)
def test_range_coder_round_trips_arbitrary_ids(seed, n_ids, n_symbols):
    rng = np.random.default_rng(seed)
    coded_bits_per_id(-rng.zipf(rng.uniform(1.01, 4), n_ids) % n_symbols, n_symbols)


def test_range_coder_compresses_patterns_at_each_context_order():
    rng = np.random.default_rng(0)
    skewed_ids = rng.integers(16, size=300_000) * 3000
    assert coded_bits_per_id(skewed_ids, 50_000) < 4.3
    first_order_ids = np.tile(rng.permutation(1000), 300)
    assert coded_bits_per_id(first_order_ids, 50_000) < 0.5
    second_order_ids = np.tile(
        [step * i % 31 for step in range(1, 31) for i in range(31)], 300
    )
    assert coded_bits_per_id(second_order_ids, 50_000) < 0.5


@pytest.fixture(scope="module")
def word_encoder(word_tokenizer):
    return CachingEncoder(Path(word_tokenizer).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, texts):
    per_word_result, full_text_result = (
        encode(pa.array(texts)) for encode in (word_encoder.by_word, word_encoder.whole)
    )
    assert [array.tolist() for array in per_word_result] == [
        array.tolist() for array in full_text_result
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, odd_corpus, output, name, by_word
):
    tokenizer_path = jobs.resolve_tokenizer_path(name)
    write_token_files(
        odd_corpus, output, tokenizer_path, end_id=1, block_tokens=100, by_word=by_word
    )
    rows = sorted(read_token_files(spark, output).collect(), key=lambda row: row.start)
    assert sort_rows((row.doc_id, row.ids) for row in rows) == sort_rows(
        encode_documents(edge_case_documents(), tokenizer_path)
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None] * 3 + sorted(doc_ids[3:])
    assert [row.start for row in rows] == np.cumsum(
        [0, *(len(row.ids) for row in rows[:-1])]
    ).tolist()


def test_job_reports_offset_token_count_and_checksum_per_document(
    spark, small_dir, word_tokenizer
):
    documents = sorted(
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected, start = [], 0
    for doc_id, ids in encode_documents(documents, word_tokenizer):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert collect_sorted(jobs.token_file_round_trip(spark, small_dir)) == sort_rows(
        expected
    )


def test_corruption_at_any_byte_is_detected_and_does_not_affect_next_block(
    spark, output, word_tokenizer
):
    documents = [(1, "first made-up text"), (2, "second made-up text")]
    write_token_files(
        table(spark, documents), output, word_tokenizer, end_id=1, block_tokens=1
    )
    index_rows = spark.read.parquet(f"{output}/index").orderBy("start").collect()
    first_block, second_block = (
        Path(output, row.file).read_bytes()[row.offset : row.offset + row.length]
        for row in index_rows
    )
    for i in range(len(first_block)):
        for corrupt_block in (
            first_block[:i],
            first_block[:i] + bytes([first_block[i] ^ 64]) + first_block[i + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                unpack_block(corrupt_block)
    assert (
        unpack_block(second_block)[1].tolist()
        == encode_documents(documents, word_tokenizer)[1][1]
    )


def test_handles_empty_corpus(spark, empty_corpus, output, word_tokenizer):
    write_token_files(empty_corpus, output, word_tokenizer, end_id=1)
    assert read_token_files(spark, output).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(empty_corpus, output, word_tokenizer, end_id=1)
