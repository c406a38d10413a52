"""Cluster near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

The similarity join uses anchor points (Afrati et al., 2014). Each fingerprint is assigned a home
anchor within the covering radius and is replicated to every anchor within that radius plus the
distance threshold. It is therefore compared with every nearby fingerprint at that fingerprint's
home anchor, so there are no false negatives.

Fingerprints are deduplicated first, which leaves at most 65 per home anchor. A fingerprint has
about 680 anchors at threshold 2. It is shuffled once per shard of anchors (about 22 times for a
small corpus and 250 times for 30 billion documents) and replicated to the anchors within the shard.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chronocite.kernels.components import find_component_roots
from chronocite.llm.arrays import equi_join_indices
from chronocite.llm.covering import CoveringCode, find_home_anchors
from chronocite.llm.documents import DOC_KEY, attach_results, map_texts, with_doc_key
from chronocite.operators.components import find_components
from chronocite.plans import limits
from chronocite.plans.joins import salt_join_inputs, lookup, summarize
from chronocite.plans.lineage import Saved, save, save_and_clean_up
from chronocite.plans.rows import aggregate

HASH_SEED = 42
_MIN_SHARD_BITS = 6
_INDEXED_POINTS_PER_SHARD = 2**14
_PROBE_BATCH_SIZE = 2**11
_VOTE_BATCH_SIZE = 2**15


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, text_hash, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Words are split on ASCII whitespace and A-Z is
    lowercased. A text shorter than a shingle forms a single shingle. A null text or one without
    words has fingerprint 0 and is clustered like any other. Rows with a null id are excluded from
    clustering and get a null ``component_id``.
    """
    fingerprint = map_texts(
        partial(_fingerprints, shingle_words=shingle_words), "bigint"
    )
    fingerprints = save(
        with_doc_key(docs).select(*DOC_KEY, fingerprint.alias("fingerprint"))
    ).table
    with_id = fingerprints.where("doc_id IS NOT NULL")
    clusters = save_and_clean_up(
        docs.sparkSession, lambda: _find_duplicate_clusters(with_id, max_distance)
    )
    component_sql = (
        "if(doc_id IS NULL, NULL, coalesce(component_id, doc_id)) AS component_id"
    )
    return lookup(fingerprints, clusters, ["fingerprint"], "left").selectExpr(
        *fingerprints.columns, component_sql
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from :func:`cluster_near_duplicates`.

    ``class_size`` is the number of rows in the cluster. If several rows share the smallest id, only
    one is kept. All rows with a null id are kept, with a null ``class_size``.
    """
    clusters = aggregate(
        cluster_near_duplicates(docs, shingle_words, max_distance).where(
            "doc_id IS NOT NULL"
        ),
        ["component_id AS doc_id"],
        text_hash="min(text_hash) FILTER (WHERE doc_id = component_id)",
        class_size="count(1)",
        claims="count_if(doc_id = component_id)",
    )
    representatives = save(clusters, contested="count_if(claims > 1)")
    annotated = attach_results(docs, representatives.select(*DOC_KEY, "class_size"))
    if not representatives.metrics["contested"]:
        return annotated.where("class_size IS NOT NULL OR doc_id IS NULL")
    deduplicated = annotated.where("class_size IS NOT NULL").dropDuplicates(["doc_id"])
    return deduplicated.unionByName(annotated.where("doc_id IS NULL"))


def link_fingerprints(distinct_fingerprints: Saved, max_distance: int) -> DataFrame:
    """Return ``(src, dst)`` edges that connect ``fingerprint`` values within ``max_distance``.

    Each task returns only a spanning forest of the pairs it finds, which preserves the connected
    components and keeps the edge count linear in the size of a dense cluster. Skewed shards are
    salted on both sides of the join.
    """
    shard_bits = max(
        _MIN_SHARD_BITS,
        (distinct_fingerprints.rows // _INDEXED_POINTS_PER_SHARD).bit_length(),
    )
    covering = CoveringCode(max_distance, shard_bits)

    def route_to_shards(batches):
        for batch in batches:
            points = _fingerprints_to_numpy(batch)
            rows, shards = covering.shards_near(points)
            is_home_shard = shards == covering.shards(find_home_anchors(points))[rows]
            routed = {
                "shard": shards,
                "fingerprint": batch[0].take(rows),
                "at_home": is_home_shard,
            }
            yield pa.record_batch(routed)

    def find_edges(
        group_key: tuple, probe_side: pa.Table, index_side: pa.Table
    ) -> pa.Table:
        sides = _fingerprints_to_numpy(probe_side), _fingerprints_to_numpy(index_side)
        edges = _compare_per_anchor(
            *sides, covering, group_key[0].as_py(), max_distance
        )
        return pa.table(list(edges.view(np.int64)), names=["src", "dst"])

    schema = "shard bigint, fingerprint bigint, at_home boolean"
    routed = save(
        distinct_fingerprints.table.select("fingerprint").mapInArrow(
            route_to_shards, schema
        )
    )
    probe_side, index_side, salted_keys = salt_join_inputs(
        routed.table.drop("at_home"),
        routed.reread().where("at_home").drop("at_home"),
        ["shard"],
        limits.task_rows(distinct_fingerprints.table.sparkSession),
    )
    cogrouped = probe_side.groupBy(salted_keys).cogroup(index_side.groupBy(salted_keys))
    return cogrouped.applyInArrow(find_edges, "src bigint, dst bigint").distinct()


def _find_duplicate_clusters(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(fingerprint, component_id)`` for clusters with more than one document."""
    distinct = save(
        aggregate(
            fingerprints, ["fingerprint"], first="min(doc_id)", last="max(doc_id)"
        )
    )
    members = find_components(link_fingerprints(distinct, max_distance)).members.table
    labelled = distinct.table.join(
        members, F.col("fingerprint") == F.col("paper_id"), "left"
    )
    duplicates = save(
        labelled.where("label IS NOT NULL OR first < last").selectExpr(
            "fingerprint", "coalesce(label, fingerprint) AS label", "first"
        )
    )
    component_ids = summarize(duplicates, ["label"], component_id="min(first)")
    return lookup(duplicates.table, component_ids, ["label"]).select(
        "fingerprint", "component_id"
    )


def _fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    vote_matrix = np.zeros((len(texts), 64), np.int64)
    for bit_votes, text in zip(vote_matrix, texts, strict=True):
        words = text.lower().split()
        shifted_words = (
            words[shift:] for shift in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        for offset in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[offset : offset + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            bit_votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        bit_votes -= len(hashes) // 2
    return pa.array(np.packbits(vote_matrix > 0).view("<i8"))


def _fingerprints_to_numpy(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _compare_per_anchor(
    probe_points: np.ndarray,
    indexed_points: np.ndarray,
    covering: CoveringCode,
    shard: int,
    max_distance: int,
) -> np.ndarray:
    indexed_points = indexed_points[np.argsort(find_home_anchors(indexed_points))]
    home_anchors = find_home_anchors(indexed_points)
    forest = np.zeros((2, 0), np.uint64)
    edge_buffer, n_buffered = [], 0
    for offset in range(0, len(probe_points), _PROBE_BATCH_SIZE):
        batch = probe_points[offset : offset + _PROBE_BATCH_SIZE]
        rows, anchors = covering.anchors_near(batch, shard)
        left_indices, right_indices = equi_join_indices(anchors, home_anchors)
        src = batch[rows[left_indices]]
        dst = indexed_points[right_indices]
        is_match = (src < dst) & (np.bitwise_count(src ^ dst) <= max_distance)
        edge_buffer.append(np.stack([src[is_match], dst[is_match]]))
        n_buffered += is_match.sum()
        if n_buffered > forest.size:
            forest = _build_spanning_forest(np.hstack([forest, *edge_buffer]))
            edge_buffer = []
            n_buffered = 0
    return _build_spanning_forest(np.hstack([forest, *edge_buffer]))


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return edges from the smallest point of each connected component to its other points."""
    points, point_indices = np.unique(edges.ravel(), return_inverse=True)
    roots = points[find_component_roots(len(points), *np.split(point_indices, 2))]
    return np.stack([roots[roots != points], points[roots != points]])
