"""Test that anchors cover the fingerprint space and anchor-based matching equals an all-pairs comparison."""

import random

import numpy as np
import pytest

from chronocite.llm.covering import CoveringCode, find_home_anchors, compute_syndromes
from chronocite.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    cluster_near_duplicates,
)
from chronocite.plans import limits
from chronocite.plans.lineage import save
from chronocite.plans.rows import create_small_df
from tests.builders import settings
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_points_have_home_anchor_and_map_to_all_anchors_within_radius():
    points = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    home_anchors = find_home_anchors(points)
    assert (
        not compute_syndromes(home_anchors).any()
        and np.bitwise_count(points ^ home_anchors).max() == 1
    )

    covering = CoveringCode(max_distance=2, shard_bits=9)
    point = points[:1]
    bit_masks = np.array([0, *(1 << bit for bit in range(64))], np.uint64)
    hamming_ball = np.unique(
        point ^ bit_masks[:, None, None] ^ bit_masks[:, None] ^ bit_masks
    )
    shards = covering.shards_near(point)[1].tolist()
    nearby_anchors = np.concatenate(
        [covering.anchors_near(point, shard)[1] for shard in shards]
    )
    assert sorted(nearby_anchors) == sorted(
        hamming_ball[compute_syndromes(hamming_ball) == 0]
    )


@pytest.mark.parametrize(
    ("distance", "task_rows"), [(0, 10**6), (2, 10**6), (2, 40), (3, 10**6)]
)
def test_linked_components_match_all_pairs_reference(spark, distance, task_rows):
    rng = random.Random(distance)
    points = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        points.append(rng.choice(points) ^ sum(1 << bit for bit in flipped_bits))
    signed_points = {point - (point >> 63 << 64) for point in points}
    fingerprints_df = save(
        create_small_df(
            spark, [(point,) for point in signed_points], "fingerprint bigint"
        )
    )
    with settings(spark, {limits.TASK_ROWS: task_rows}):
        edges = collect_sorted_rows(link_fingerprints(fingerprints_df, distance))
    expected = plain.cluster_fingerprints(
        {point: point for point in signed_points}, distance
    )
    assert plain.label_components(signed_points, edges) == expected


def test_fingerprints_and_clusters_match_reference_on_near_duplicates_and_edge_cases(
    spark, either_size
):
    base = generate_text("base", 400)
    variants = [f"{base} {generate_text('tail', count)}" for count in range(0, 90, 3)]
    texts = [
        *variants,
        base.upper(),
        *[generate_text("copied", 30)] * 20,
        *EDGE_CASE_TEXTS,
        "a b " * 40_000,
    ]
    docs = list(enumerate(texts, -3))
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in docs}
    components = plain.cluster_fingerprints(fingerprints, 2)
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in components.items()
    )
    actual = cluster_near_duplicates(documents(spark, docs)).collect()
    assert sorted(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == [
        (doc_id, fingerprints[doc_id], components[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_keeps_one_row_per_cluster(spark):
    a = generate_text("a", 40)
    b = generate_text("b", 40)
    docs = [
        (3, a),
        (2, a),
        (2, a),
        (2, a.upper()),
        (5, b),
        (7, None),
        (8, ""),
        *[(None, a)] * 2,
    ]
    result = drop_near_duplicates(with_conflicting_columns(documents(spark, docs)))
    expected = [(2, 4), (5, 1), (7, 2), (None, None), (None, None)]
    assert collect_sorted_rows(result.select("doc_id", "class_size")) == expected
    assert_input_columns_preserved(result, ["class_size"])


def test_rejects_unsupported_max_distance():
    with pytest.raises(ValueError, match="between 0 and 3"):
        CoveringCode(max_distance=4, shard_bits=6)
