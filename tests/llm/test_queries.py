"""Test the built-in corpus queries on the provided datasets and on empty tables."""

import hashlib
import os
import zlib
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from tokenizers import Tokenizer

from chronocite.llm import queries, queries_sql
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import read_rows, write_corpus


@pytest.fixture(scope="module")
def tables(collections):
    return os.path.join(collections, "sf0.01")


@pytest.fixture(scope="module")
def texts(tables):
    return dict(read_rows(tables, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def unseen_labels(tables):
    labels = read_rows(tables, "labels", "doc_id", "quality")
    return {
        doc_id: label for doc_id, label in labels if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }


@pytest.mark.parametrize(
    "name",
    [
        "archive_round_trip",
        "common_lines_removed",
        "repeated_passages_removed",
        "compressed_embeddings",
    ],
)
def test_query_matches_reference_sql(spark, sample, name):
    result = getattr(queries, name)(spark, sample)
    assert_matches_sql(result, sample, getattr(queries_sql, name.upper()))


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (queries.secret_spans, plain.known_secrets, "assign access hex"),
        (
            queries.personal_data_spans,
            plain.evident_personal_data,
            "email ip card phone",
        ),
    ],
)
def test_span_reports(spark, tables, texts, query, find, kinds):
    rows = collect_sorted_rows(query(spark, tables).drop("scores"))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = [":".join(map(str, span)) for span in find(texts[doc_id])]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in kinds.split()
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(",")) and bool(spans) == bool(
            expected_spans
        )


def test_context_increases_personal_data_score(spark, tmp_path):
    # The IP address is synthetic test data.
    docs = [(1, "10.0.0.7"), (2, "the server 10.0.0.7"), (3, None)]
    result = queries.personal_data_spans(spark, write_corpus(tmp_path, documents=docs))
    no_context, in_context, null_text = (
        scores for _, scores in collect_sorted_rows(result.select("doc_id", "scores"))
    )
    assert float(no_context) == 0.6 < float(in_context) and null_text == ""


def test_simhash_components(spark, sample):
    docs = read_rows(sample, "documents", "doc_id", "text")
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in docs}
    components = plain.cluster_fingerprints(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    ]
    assert_rows_equal(queries.simhash_components(spark, sample), expected)


def test_packed_sequences(spark, tables, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    chunks = queries.packed_sequences(spark, tables).collect()
    for doc_id, start, length, checksum, doc_tokens, _, _ in chunks:
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        assert doc_tokens == len(token_ids[doc_id])
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens > 0.98 * 1024 * len({chunk.sequence_id for chunk in chunks})


def test_quality_scores_predict_held_out_labels(spark, tables, unseen_labels):
    scores = queries.quality_scores(spark, tables).where("held_out")
    predicted = dict(collect_sorted_rows(scores.select("doc_id", "predicted")))
    assert (
        np.mean([predicted[doc_id] == label for doc_id, label in unseen_labels.items()])
        > 0.95
    )


def test_quality_scores_ignore_held_out_labels_language_and_source(
    spark, sample, tmp_path
):
    labels = read_rows(sample, "labels", "doc_id", "quality")
    flipped_labels = [
        (i, 1 - label if zlib.crc32(b"%d" % i) % 5 == 0 else label)
        for i, label in labels
    ]
    text_only_docs = read_rows(sample, "documents", "doc_id", "text")
    modified_dir = write_corpus(
        tmp_path, documents=text_only_docs[::-1], labels=flipped_labels
    )
    expected = collect_sorted_rows(queries.quality_scores(spark, sample))
    assert_rows_equal(queries.quality_scores(spark, modified_dir), expected)


def test_quality_verdicts_predict_held_out_labels(spark, tables, texts, unseen_labels):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, tables).collect()
    }
    assert all(
        verdicts[doc_id][1:6] == plain.text_counts(text)
        for doc_id, text in texts.items()
    )
    eligible_ids = [
        doc_id for doc_id in unseen_labels if not verdicts[doc_id].base_failed
    ]
    assert (
        np.mean(
            [verdicts[doc_id].kept == unseen_labels[doc_id] for doc_id in eligible_ids]
        )
        > 0.95
    )


def test_benchmark_contamination(spark, tables, texts):
    items = dict(read_rows(tables, "benchmark", "item_id", "text"))
    result = queries.benchmark_contamination(spark, tables).where("contaminated")
    flagged = dict(collect_sorted_rows(result.select("doc_id", "items")))
    exact_match_ids = {
        i for i, text in texts.items() if any(item in text for item in items.values())
    }
    assert exact_match_ids and exact_match_ids <= set(flagged)
    for doc_id, item_ids in flagged.items():
        assert all(
            plain.has_overlap(texts[doc_id], items[int(item_id)])
            for item_id in item_ids.split(",")
        )


def test_source_mix(spark, tables, texts):
    sources = dict(read_rows(tables, "documents", "doc_id", "source"))
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text in texts.items():
        sizes[sources[doc_id]] += len(plain.split_words(text))
    weights = dict(zip(sorted(sizes), cycle([5, 2, 1])))
    targets = plain.allocate_capped_shares(
        sizes.total(), weights, {s: 3 * n for s, n in sizes.items()}
    )
    rows = queries.source_mix(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        source = sources[row.doc_id]
        assert row.size == len(plain.split_words(texts[row.doc_id]))
        assert row.source_size == sizes[source]
        assert (
            row.target == pytest.approx(targets[source]) and row.taken <= 3 * row.size
        )
        sampled_sizes[source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.05)


@pytest.mark.parametrize(
    "query",
    [
        queries.archive_round_trip,
        queries.common_lines_removed,
        queries.packed_sequences,
        queries.repeated_passages_removed,
        queries.secret_spans,
        queries.simhash_components,
        queries.personal_data_spans,
        queries.quality_scores,
        queries.benchmark_contamination,
        queries.quality_verdicts,
        queries.source_mix,
        queries.compressed_embeddings,
    ],
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
