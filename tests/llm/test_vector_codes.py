"""Test that comparing only moved centroids yields the same product quantization codes as a full scan."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronocite.llm import queries, queries_sql, vector_codes
from chronocite.llm.vector_codes import Codebooks, compress
from chronocite.plans.rows import create_small_df
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    assert_input_columns_preserved,
    with_conflicting_columns,
    write_corpus,
)

INVALID_VECTORS = [None, [None] * 64, [0.5] * 63 + [math.nan], [-math.inf] + [0.5] * 63]


def table(spark, rows):
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def make_random_vectors(count, size, bound):
    rng = random.Random(0)
    return [
        [rng.randint(-bound, bound) / 512 for _ in range(size)] for _ in range(count)
    ]


@pytest.mark.parametrize(("values", "rounds"), [(3, 6), (300, 5), (300, 0)])
def test_codes_match_full_scan_including_ties(spark, values, rounds):
    vectors = make_random_vectors(300, 8, values)
    expected, centroids = plain.product_quantize(
        vectors, parts=4, entries=12, rounds=rounds
    )
    encoded_df, codebooks = compress(table(spark, enumerate(vectors)), 4, 12, rounds)
    assert codebooks.entries.tolist() == centroids
    assert_rows_equal(
        encoded_df, [(vec_id, *row) for vec_id, row in enumerate(expected)]
    )


@pytest.mark.parametrize("largest", [5, 1182, 5000, 27_000_000, 700_000_000])
def test_nearest_resolves_near_ties_across_magnitudes(largest):
    subvectors, centroids = largest - np.random.default_rng(0).integers(
        0, 4, (2, 50, 4)
    )
    subvectors[::2] *= -1
    expected = [
        min(
            (plain.squared_distance(subvector, centroid), i)
            for i, centroid in enumerate(centroids.tolist())
        )
        for subvector in subvectors.tolist()
    ]
    indexes, distances = vector_codes.nearest(subvectors, centroids)
    assert list(zip(distances.tolist(), indexes.tolist(), strict=True)) == expected


def test_subvector_with_unchanged_centroid_is_compared_only_to_moved_centroids(
    monkeypatch,
):
    call_sizes = []
    original_nearest = vector_codes.nearest

    def nearest_spy(subvectors, centroids):
        call_sizes.append((len(subvectors), len(centroids)))
        return original_nearest(subvectors, centroids)

    monkeypatch.setattr(vector_codes, "nearest", nearest_spy)
    subvectors = np.array([[5], [15], [11], [29]])
    centroids = np.array([[0], [10], [20], [30]])
    indexes = np.array([0, 2, 1, 3])
    distances = np.array([25, 25, 81, 1])
    vector_codes.update_assignments(
        subvectors, centroids, np.array([0, 1, 0, 0], bool), indexes, distances
    )
    assert call_sizes == [(1, 4), (3, 1)]
    assert (indexes.tolist(), distances.tolist()) == ([0, 1, 1, 3], [25, 25, 1, 1])


def test_trained_codebooks_encode_and_decode_vectors(spark):
    vectors = make_random_vectors(400, 6, 300)
    encoded_df, codebooks = compress(
        table(spark, enumerate(vectors)), parts=3, entries=200
    )
    assert_rows_equal(
        codebooks.encode(table(spark, enumerate(vectors))),
        collect_sorted_rows(encoded_df),
    )
    for vec_id, error, decoded in encoded_df.select(
        "vec_id", "error", codebooks.decode("code")
    ).collect():
        quantized = (
            [math.floor(256 * x) for x in vector]
            for vector in (vectors[vec_id], decoded)
        )
        assert plain.squared_distance(*quantized) == error
    nullable_code = F.when(F.col("vec_id") < 5, F.col("code"))
    assert encoded_df.where(codebooks.decode(nullable_code).isNotNull()).count() == 5


def test_training_resumes_from_stored_codebooks(spark, tmp_path):
    vectors = make_random_vectors(300, 8, 300)
    path = str(tmp_path / "codebooks")
    _, codebooks = compress(
        table(spark, enumerate(vectors)), parts=4, entries=12, rounds=1
    )
    codebooks.to_table(spark).repartition(3).write.parquet(path)
    stored_df = spark.read.parquet(path)
    encoded_df, codebooks = Codebooks.from_table(stored_df).refine(
        table(spark, enumerate(vectors)), rounds=2
    )
    expected, centroids = plain.product_quantize(vectors, parts=4, entries=12, rounds=3)
    assert codebooks.entries.tolist() == centroids
    assert_rows_equal(
        encoded_df, [(vec_id, *row) for vec_id, row in enumerate(expected)]
    )
    for invalid_df in (
        stored_df.limit(0),
        stored_df.limit(47),
        stored_df.union(stored_df),
    ):
        with pytest.raises(ValueError, match="whole set"):
            Codebooks.from_table(invalid_df)


def test_centroid_initialization_breaks_id_ties_by_vector(spark):
    rows = [
        (None, [0.0]),
        (0, None),
        (1, [4.0]),
        (2, [3.0]),
        (2, [1.0]),
        (2, [2.0]),
        (3, [0.5]),
    ]
    _, codebooks = compress(table(spark, rows), parts=1, entries=3, rounds=0, scale=1)
    assert codebooks.entries.ravel().tolist() == [4, 1, 2]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, [1.0, 1.0, 1.0]),
        (7, [-0.001]),
        (7, []),
        (7, []),
        (3, [0.5, 0.25, 1e300]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*rows, *enumerate(INVALID_VECTORS)])
    )
    encoded_df, codebooks = compress(vectors_df, parts=2)
    assert codebooks.entries[0].tolist() == [
        [128, 64],
        [-1, 0],
        [0, 0],
        [0, 0],
        [256, 256],
    ]
    expected_codes = [
        (3, b"\0\0"),
        (7, b"\1\1"),
        (7, b"\2\1"),
        (7, b"\2\1"),
        (None, b"\4\4"),
    ]
    assert_rows_equal(
        encoded_df.select("vec_id", "code", "error"),
        [(*row, 0) for row in expected_codes],
    )
    assert_input_columns_preserved(encoded_df, ["code", "error"])


def test_returns_no_codes_when_all_vectors_are_invalid(spark):
    encoded_df, codebooks = compress(table(spark, enumerate(INVALID_VECTORS)))
    assert encoded_df.collect() == [] and codebooks.entries.size == 0


def test_handles_duplicate_vectors_and_null_labels(spark, tmp_path, either_size):
    vectors = [
        *INVALID_VECTORS,
        *[[0.25] * 64] * 50,
        *make_random_vectors(100, 64, 200),
    ]
    rows = [
        (vec_id, vector, vec_id % 3 or None) for vec_id, vector in enumerate(vectors)
    ]
    corpus_dir = write_corpus(tmp_path, embeddings=rows)
    result = queries.compressed_embeddings(spark, corpus_dir)
    assert_matches_sql(result, corpus_dir, queries_sql.COMPRESSED_EMBEDDINGS)
