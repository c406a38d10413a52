"""Compress embeddings to one byte per subvector with product quantization (Jégou et al., 2011).

Vectors are quantized to integers and split into subvectors (``parts``). Each subvector is replaced
by the index of the nearest centroid (``entries``) in its subspace's codebook. All arithmetic is on
integers, so the result does not depend on how the rows are partitioned.

Codebooks are trained on all rows with Lloyd's algorithm, searching only *active* centroids
(Kaukoranta, Fränti and Nevalainen, 2000). Each subvector's assignment and exact distance are stored
between iterations. If its centroid did not move, no other static centroid can have come closer, so
the subvector is compared only with the centroids that moved. Vectors are never shuffled; only the
per-centroid partial sums are.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronocite.llm.arrays import make_binary_array, make_list_array, make_struct_array
from chronocite.plans.lineage import save
from chronocite.plans.rows import aggregate, create_small_df

MOST_ENTRIES = 256

_IS_USABLE = "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
_ASSIGNMENT = "code binary, distances array<bigint>"
_ENTRY = "part int, entry int, piece array<bigint>, scale bigint"


@dataclass(frozen=True)
class Codebooks:
    """PQ codebooks: ``entries[part, index]`` is a centroid, multiplied by ``scale`` and floored."""

    entries: np.ndarray
    scale: int

    @classmethod
    def from_table(cls, table: DataFrame) -> "Codebooks":
        """Load the rows of :meth:`to_table` in any order. Raise on missing or duplicate rows."""
        rows = (
            table.select("part", "entry", "piece", "scale")
            .orderBy("part", "entry")
            .collect()
        )
        parts, entries = (
            len({row[name] for row in rows}) for name in ("part", "entry")
        )
        is_complete = [row[:2] for row in rows] == list(np.ndindex(parts, entries))
        if not is_complete or len({row.scale for row in rows}) != 1:
            raise ValueError("the table does not hold one whole set of codebooks")
        centroids = np.array([row.piece for row in rows], np.int64)
        return cls(centroids.reshape(parts, entries, -1), rows[0].scale)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return ``(part, entry, piece, scale)`` rows to store alongside the codes they decode."""
        indexes = np.ndindex(self.entries.shape[:2])
        rows = ((*index, self.entries[index].tolist(), self.scale) for index in indexes)
        return create_small_df(spark, rows, _ENTRY)

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Encode new vectors like :func:`compress`, truncating them to the trained dimension."""
        return self.refine(vectors, rounds=0)[0]

    def refine(self, vectors: DataFrame, rounds: int) -> tuple[DataFrame, "Codebooks"]:
        """Train and encode like :func:`compress`, warm-starting from these centroids."""
        parts, _, subvector_dim = self.entries.shape
        state = _quantize_vectors(vectors, parts * subvector_dim, self.scale)
        codebooks = self.entries
        checkpoint = moved_mask = None
        for _ in range(rounds):
            old_checkpoint = checkpoint
            checkpoint = save(_assign_codes(state, codebooks, moved_mask))
            if old_checkpoint:
                old_checkpoint.discard()
            state = checkpoint.table
            old_codebooks = codebooks
            codebooks = _update_codebooks(checkpoint.table, codebooks)
            moved_mask = (codebooks != old_codebooks).any(axis=2)
            if not moved_mask.any():
                break
        return _select_coded_rows(
            _assign_codes(state, codebooks, moved_mask)
        ), Codebooks(codebooks, self.scale)

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector at the midpoint of its quantization cell. A null code gives null."""

        def decode_batch(codes: pa.Array) -> pa.Array:
            parts, _, subvector_dim = self.entries.shape
            centroids = self.entries[
                np.arange(parts), _unpack_codes(codes.drop_null(), parts)
            ]
            lengths = (
                codes.is_valid().to_numpy(zero_copy_only=False) * parts * subvector_dim
            )
            return make_list_array((centroids.ravel() + 0.5) / self.scale, lengths)

        return F.when(
            F.isnotnull(code), F.arrow_udf(decode_batch, "array<double>")(code)
        )


def compress(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on ``(vec_id, embedding)`` and replace embeddings with ``code`` and ``error``.

    ``code`` has one byte per subvector, and ``error`` is the squared reconstruction error in
    quantized units. Centroids are initialized from the vectors with the smallest ids, so fewer than
    ``entries`` rows give smaller codebooks. Each iteration moves a centroid to the floored mean of
    its subvectors; the centroid of an empty cluster is unchanged. Distance ties go to the lowest
    centroid index.

    Rows whose vector is null or has a null, infinite or NaN component are dropped. Vectors are
    zero-padded to the maximum length, rounded up to a multiple of ``parts``. Components whose
    squares could overflow a 64-bit sum are clipped; with the defaults and 64 dimensions, the limit
    is 741,455. Null ids sort last, equal ids are ordered by vector, and duplicate rows are each
    counted. Other columns are preserved. Empty input gives empty output and empty codebooks.
    """
    if not (0 < entries <= MOST_ENTRIES and parts > 0 and scale > 0):
        raise ValueError(f"a code needs parts, a scale and 1 to {MOST_ENTRIES} entries")
    max_dim = vectors.where(_IS_USABLE).selectExpr("max(size(embedding))").first()[0]
    subvector_dim = math.ceil((max_dim or 1) / parts)
    seeds = _collect_initial_points(
        vectors, entries, parts * subvector_dim, scale
    ).reshape(-1, parts, subvector_dim)
    return Codebooks(seeds.swapaxes(0, 1), scale).refine(vectors, rounds)


def nearest(pieces: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest centroid index (lowest on ties) and squared distance."""
    max_abs = int(max(np.abs(array).max(initial=0) for array in (pieces, entries)))
    dtype = _select_exact_dtype(3 * entries.shape[1] * max_abs**2)
    scores = pieces.astype(dtype) @ (-2 * entries.T).astype(dtype)
    scores += (entries**2).sum(axis=1).astype(dtype)
    best = scores.argmin(axis=1)
    return best, scores[np.arange(len(best)), best].astype(np.int64) + (
        pieces**2
    ).sum(axis=1)


def update_assignments(
    pieces: np.ndarray,
    entries: np.ndarray,
    moved_mask: np.ndarray,
    assignments: np.ndarray,
    distances: np.ndarray,
) -> None:
    """Update one subspace's ``assignments`` and ``distances`` in place after centroids move."""
    active = np.flatnonzero(moved_mask)
    if not len(active):
        return
    static = np.flatnonzero(~moved_mask[assignments])
    stale = np.flatnonzero(moved_mask[assignments])
    assignments[stale], distances[stale] = nearest(pieces[stale], entries)
    best, new_dist = nearest(pieces[static], entries[active])
    candidates = active[best]
    old_dist = distances[static]
    is_better = (new_dist < old_dist) | (
        (new_dist == old_dist) & (candidates < assignments[static])
    )
    assignments[static[is_better]], distances[static[is_better]] = (
        candidates[is_better],
        new_dist[is_better],
    )


def _select_exact_dtype(most: int) -> type:
    """Return the fastest matmul dtype that exactly represents every integer up to ``most``."""
    return np.float32 if most <= 2**24 else np.float64 if most <= 2**53 else np.int64


def _quantize_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Return ``(row, point)``: a struct of the other columns and the vector as ``size`` integers."""
    clip_limit = math.isqrt((2**63 - 1) // size) // 2
    quantized_sql = (
        f"floor(greatest(-{clip_limit}D, least({clip_limit}D, {scale} * double(x))))"
    )
    padded_sql = (
        f"concat(transform(embedding, x -> {quantized_sql}), array_repeat(0L, {size}))"
    )
    valid_df = vectors.where(_IS_USABLE)
    return valid_df.selectExpr(
        "struct(* EXCEPT (embedding)) AS row",
        f"slice({padded_sql}, 1, {size}) AS point",
    )


def _collect_initial_points(
    vectors: DataFrame, count: int, size: int, scale: int
) -> np.ndarray:
    """Collect the points with the smallest ids, filtering first to avoid quantizing every row."""
    valid_df = vectors.select("vec_id", "embedding").where(_IS_USABLE)
    ids = valid_df.select("vec_id").dropna().orderBy("vec_id").limit(count).collect()
    if len(ids) == count:
        valid_df = valid_df.where(F.col("vec_id") <= ids[-1].vec_id)
    sorted_df = _quantize_vectors(valid_df, size, scale).orderBy(
        F.asc_nulls_last("row.vec_id"), "point"
    )
    return np.array([row.point for row in sorted_df.limit(count).collect()], np.int64)


def _assign_codes(
    state: DataFrame, codebooks: np.ndarray, moved_mask: np.ndarray | None = None
) -> DataFrame:
    """Return ``(row, point, code, distances)``. Omit ``moved_mask`` for the initial assignment."""

    @F.arrow_udf(_ASSIGNMENT)
    def assign(*columns: pa.Array) -> pa.Array:
        return _assign_batch(codebooks, moved_mask, *columns)

    previous_cols = [] if moved_mask is None else ["code", "distances"]
    assigned_df = state.select(
        "row", "point", assign("point", *previous_cols).alias("assignment")
    )
    return assigned_df.select("row", "point", "assignment.*")


def _assign_batch(
    codebooks: np.ndarray,
    moved_mask: np.ndarray | None,
    points: pa.Array,
    *previous: pa.Array,
) -> pa.Array:
    parts, entries, subvector_dim = codebooks.shape
    subvectors = points.flatten().to_numpy().reshape(-1, parts, subvector_dim)
    if previous:
        assignments = _unpack_codes(previous[0], parts).copy()
        distances = previous[1].flatten().to_numpy().reshape(-1, parts).copy()
    else:
        moved_mask = np.ones((parts, entries), bool)
        assignments, distances = (
            np.zeros(subvectors.shape[:2], dtype) for dtype in (np.uint8, np.int64)
        )
    for part in range(parts):
        update_assignments(
            subvectors[:, part],
            codebooks[part],
            moved_mask[part],
            assignments[:, part],
            distances[:, part],
        )
    return make_struct_array(
        code=make_binary_array(
            assignments.ravel(), parts * np.arange(len(subvectors) + 1)
        ),
        distances=make_list_array(distances.ravel(), np.full(len(subvectors), parts)),
    )


def _unpack_codes(codes: pa.Array, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, parts)


def _update_codebooks(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one Lloyd update step. The driver collects one row per centroid component."""
    partial_sums = state.select("point", "code").mapInArrow(
        partial(_sum_subvectors, codebooks.shape),
        "place bigint, total bigint, pieces bigint",
    )
    mean_sql = "(sum(total) - pmod(sum(total), sum(pieces))) DIV sum(pieces)"
    means = aggregate(partial_sums, ["place"], mean=mean_sql).toArrow()
    codebooks = codebooks.copy()
    codebooks.flat[means["place"].to_numpy()] = means["mean"].to_numpy()
    return codebooks


def _sum_subvectors(
    shape: tuple[int, int, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition of any size to one sum and count per used flat codebook index."""
    parts, entries, subvector_dim = shape
    totals, counts = np.zeros((2, math.prod(shape)), np.int64)
    for batch in batches:
        centroid_ids = entries * np.arange(parts) + _unpack_codes(batch["code"], parts)
        flat_indexes = (
            subvector_dim * centroid_ids[:, :, np.newaxis] + np.arange(subvector_dim)
        ).ravel()
        np.add.at(totals, flat_indexes, batch["point"].flatten().to_numpy())
        counts += np.bincount(flat_indexes, minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.record_batch(
        {"place": used, "total": totals[used], "pieces": counts[used]}
    )


def _select_coded_rows(state: DataFrame) -> DataFrame:
    error = F.expr("aggregate(distances, 0L, (total, distance) -> total + distance)")
    row = F.col("row").withField("code", F.col("code")).withField("error", error)
    return state.select(row.alias("row")).select("row.*")
