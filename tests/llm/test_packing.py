"""Tests that sequence packing preserves token IDs and follows first-fit decreasing placement."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chronocite.llm.packing import (
    assemble_sequences,
    chunk_documents,
    first_fit,
    pack_chunks,
)
from chronocite.llm.queries import TOKENIZER_FILE
from chronocite.llm.tokenizing import Encoder
from chronocite.plans.rows import create_small_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"
FRAGMENTS = [
    *"aZé日7٣.,'-_ \t\n\r\x0b\x1c\x00\x7f\x85\u00a0\u1680\u2003\u2028\u3000\u0301\U0001f600",
    *(" ", "  ", "'s", "'re", "'ll", "the", "<|endoftext|>", "<|", "\uffff"),
]


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def numbers(id_bytes):
    return np.frombuffer(id_bytes, "<u4").tolist()


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(get_tokenizer_path(name))
    assert (encoder.ranks is not None) == (name == TOKENIZER_FILE)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_encodings_match(texts):
        encoded = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoded] == expected

    assert_encodings_match()


@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + length <= 20
        )
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20), strict=True)) == expected


def test_packs_long_document_without_truncation(spark):
    text = generate_text("long", 120_000)
    packed = pack_chunks(
        chunk_documents(documents(spark, [(1, text)]), get_tokenizer_path())
    )
    ids = numbers(b"".join(chunk.ids for chunk in packed.orderBy("start").collect()))
    assert ids == [*Tokenizer.from_file(get_tokenizer_path()).encode(text).ids, 0]


def test_assemble_sequences_handles_null_token_ids_and_duplicate_chunks(spark):
    chunks = [(0, 0, 1, None), *[(1, 0, 1, b"\7\0\0\0")] * 2]
    packed = create_small_df(
        spark, chunks, "sequence_id long, offset long, length long, ids binary"
    )
    expected = [(0, 1, [0], None), (1, 2, [0, 0], b"\7\0\0\0" * 2)]
    assert collect_sorted_rows(assemble_sequences(packed)) == expected


def test_documents_round_trip_through_packed_sequences(spark):
    docs = list(
        enumerate([*(generate_text(n, 3 * n) for n in range(60)), *EDGE_CASE_TEXTS])
    )
    docs_df = with_conflicting_columns(documents(spark, docs))
    packed = pack_chunks(
        chunk_documents(docs_df, get_tokenizer_path(), 64), 64, group_tokens=4000
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 64, 9).collect()
    }
    restored = defaultdict(list)
    end_offsets = defaultdict(list)
    for chunk in packed.orderBy("start").collect():
        assert chunk.start == len(restored[chunk.doc_id]) < chunk.doc_tokens
        token_ids = numbers(sequences[chunk.sequence_id].ids)
        restored[chunk.doc_id] += token_ids[chunk.offset : chunk.offset + chunk.length]
        end_offsets[chunk.sequence_id].append(chunk.offset + chunk.length)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert restored == {
        doc_id: [*tokenizer.encode(text or "").ids, 0] for doc_id, text in docs
    }
    for sequence_id, sequence in sequences.items():
        assert [0, *sorted(end_offsets[sequence_id])] == [
            *sequence.boundaries,
            sequence.length,
        ]
        padding = (
            [] if sequence.length.bit_count() == 1 else [9] * (64 - sequence.length)
        )
        assert (
            sequence.length <= 64
            and numbers(sequence.ids)[sequence.length :] == padding
        )


def test_packs_longest_chunks_first_and_breaks_ties_by_doc_id(spark):
    chunks = create_small_df(
        spark, [(1, 0, 3), (2, 0, 6), (3, 0, 4), (4, 0, 6), (5, 0, 1)], PIECES_SCHEMA
    )
    packed = pack_chunks(chunks, capacity=10).select("doc_id", "sequence_id", "offset")
    assert collect_sorted_rows(packed) == [
        (1, 1, 6),
        (2, 0, 0),
        (3, 0, 6),
        (4, 1, 0),
        (5, 1, 9),
    ]


def test_grouped_packing_is_efficient_and_independent_of_partitioning(spark):
    chunks = spark.range(9000).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id * 37 % 1024 AS length"
    )
    packed = pack_chunks(chunks, group_tokens=2**20)
    assert collect_sorted_rows(packed) == collect_sorted_rows(
        pack_chunks(chunks.repartition(5), group_tokens=2**20)
    )
    assert (
        packed.selectExpr("sum(length) / 1024 / count(DISTINCT sequence_id)").first()[0]
        > 0.98
    )


def test_packs_null_doc_ids_and_duplicate_rows(spark):
    chunks = chunk_documents(
        documents(spark, [(None, "a"), (1, "a"), (1, "a")]), get_tokenizer_path()
    )
    assert collect_sorted_rows(pack_chunks(chunks).select("doc_id", "offset")) == [
        (1, 0),
        (1, 2),
        (None, 4),
    ]


@pytest.mark.parametrize("hot_id", ["NULL", "7"])
def test_hot_doc_id_does_not_skew_group_sizes(spark, hot_id):
    chunks = spark.range(9000).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id",
        "0L AS start",
        "8L AS length",
        "id AS lot",
    )
    packed = pack_chunks(chunks, capacity=16, group_tokens=7201).collect()
    assert sorted(chunk.lot for chunk in packed) == list(range(9000))
    assert len({(chunk.sequence_id, chunk.offset) for chunk in packed}) == 9000
    assert max(Counter(chunk.sequence_id % 10 for chunk in packed).values()) < 1100


def test_extra_columns_pass_through_unless_overwritten_by_output(spark):
    columns = ("offset", "sequence_id", "group", "tokens")
    chunks = create_small_df(spark, [(1, 0, 3)], PIECES_SCHEMA).selectExpr(
        "*", *(f"'a' {name}" for name in columns)
    )
    assert collect_sorted_rows(pack_chunks(chunks).select(*columns)) == [
        (0, 0, "a", "a")
    ]


def test_rejects_chunk_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_chunks(create_small_df(spark, [(1, 0, 11)], PIECES_SCHEMA), capacity=10)
