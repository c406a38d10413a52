"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chronocite.llm.queries import TOKENIZER_FILE, read_table
from chronocite.plans.lineage import save
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

FOOTER = "all rights reserved"
BENCHMARK_ITEM = generate_text("item", 20)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 60 + doc_id) for doc_id in range(40)}
# Synthetic, deliberately garbled text.
JUNK_DOCS = {
    doc_id: generate_text(doc_id, 70).replace(" ", "$$$ ") for doc_id in range(100, 120)
}
# COPY is an exact duplicate of a clean document only after the footer is removed.
COPY, LEAK = 200, 201


@pytest.fixture
def tables(tmp_path):
    texts = {doc_id: f"{text}\n{FOOTER}" for doc_id, text in CLEAN_DOCS.items()}
    texts |= JUNK_DOCS | {
        COPY: f"{FOOTER}\n" * 3 + CLEAN_DOCS[3],
        LEAK: f"{generate_text('leak', 60)} {BENCHMARK_ITEM}",
    }
    return write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | JUNK_DOCS
        ],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_removes_expected_content(spark, tables):
    docs, ids_by_stage = read_table(spark, tables, "documents"), []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = save(stage(spark, docs, tables)).table
        assert docs.dtypes == input_dtypes
        ids_by_stage.append({row.doc_id for row in docs.collect()})
    assert ids_by_stage == [
        {*CLEAN_DOCS, COPY, LEAK},
        {*CLEAN_DOCS, COPY, LEAK},
        {*CLEAN_DOCS, LEAK},
        {*CLEAN_DOCS},
    ]
    expected = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in CLEAN_DOCS.items()
    ]
    assert sorted(docs.collect()) == expected


def test_pipeline_packs_only_clean_documents(spark, tables):
    assert {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, tables).collect()
    } == set(CLEAN_DOCS)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path, name, stage):
    long_text = generate_text("long", 60_000).replace(" wa", "\n")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (4, EDGE_CASE_TEXTS[4]),
        (None, "no id"),
    ]
    tables = write_corpus(
        tmp_path, documents=rows, labels=[(1, None)], benchmark=[(None, None)]
    )
    result = stage(
        spark, with_conflicting_columns(read_table(spark, tables, "documents")), tables
    )
    if name == "packing":
        tokenizer = Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        )
        expected = Counter()
        for doc_id, text in rows:
            expected[doc_id] += len(tokenizer.encode(text or "").ids) + 1
        assert_rows_equal(result.groupBy("doc_id").sum("length"), expected.items())
        return
    if name == "simhash_near_dedup":
        # Texts with no words are deduplicated to the first one, and the duplicate row is dropped.
        rows = [rows[0], *rows[4:-2], rows[-1]]
    assert result.columns == list(corpus_pipeline.COLUMNS)
    texts = result.selectExpr("doc_id", "coalesce(text, '')")
    assert_rows_equal(texts, [(doc_id, text or "") for doc_id, text in rows])


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
