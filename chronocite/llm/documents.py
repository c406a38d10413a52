"""Apply vectorized functions to a DataFrame's text column and join the results back to its rows."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronocite.plans.joins import fits_broadcast
from chronocite.plans.lineage import Saved

# The join key includes the text hash so results never join to a different text with the same ID.
DOC_KEY = ("doc_id", "text_hash")
# Sized so that the arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = 2**19


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text_hash, text)`` for every row."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def attach_results(docs: DataFrame, results: Saved) -> DataFrame:
    """Left join ``results``, which must be unique on ``DOC_KEY``, broadcasting it if it fits."""
    results_df = (
        F.broadcast(results.table) if fits_broadcast(results) else results.table
    )
    return join_results(docs, results_df)


def join_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Like :func:`attach_results`, but use the join strategy hinted on ``results_df``."""
    result_cols = [name for name in results_df.columns if name not in DOC_KEY]
    docs = docs.drop(*result_cols)
    same_id = docs["doc_id"].eqNullSafe(results_df["doc_id"])
    joined = docs.join(
        results_df,
        same_id & (F.xxhash64(docs["text"]) == results_df["text_hash"]),
        "left",
    )
    return joined.select(docs["*"], *(results_df[name] for name in result_cols))


def to_utf8_bytes(column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    *arg_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Evaluate ``func(texts, *arg_cols)`` as an Arrow UDF over lists of UTF-8 encoded texts."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (func(*inputs) for _, inputs in _iter_slices(columns, slice_bytes))
        return pa.concat_arrays(list(chunks))

    return F.arrow_udf(apply, return_type)(to_utf8_bytes("text"), *arg_cols)


def flat_map_texts(
    docs: DataFrame,
    func: Callable[..., tuple[np.ndarray, Mapping[str, object]]],
    result_schema: str,
    keep_cols: Sequence[str],
    arg_cols: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each text to zero or more rows with ``keep_cols`` followed by ``result_schema``.

    ``func(texts, *arg_cols)`` returns the source text index of each output row and the new columns.
    """
    return flat_map_texts_batched(
        docs,
        lambda *inputs: [func(*inputs)],
        result_schema,
        keep_cols,
        arg_cols,
        slice_bytes,
    )


def flat_map_texts_batched(
    docs: DataFrame,
    func: Callable[..., Iterable[tuple[np.ndarray, Mapping[str, object]]]],
    result_schema: str,
    keep_cols: Sequence[str],
    arg_cols: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like :func:`flat_map_texts`, for a ``func`` that yields its output in batches."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, inputs in _iter_slices(
                batch.columns[len(keep_cols) :], slice_bytes
            ):
                for row_indices, columns in func(*inputs):
                    passthrough = {
                        name: batch[name].take(offset + row_indices)
                        for name in keep_cols
                    }
                    yield pa.record_batch({**passthrough, **columns})

    schema = f"{docs.select(*keep_cols).schema.toDDL()}, {result_schema}"
    return docs.select(
        *keep_cols, to_utf8_bytes("text").alias("text"), *arg_cols
    ).mapInArrow(apply, schema)


def _iter_slices(columns: Sequence[pa.Array], size: int) -> Iterator[tuple[int, list]]:
    """Yield ``(row offset, columns)`` for slices containing roughly ``size`` bytes of text."""
    texts, *arg_arrays = columns
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy())
    split_points = (np.flatnonzero(np.diff(cumulative_bytes // size)) + 1).tolist()
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield start, [
            texts[start:end].to_pylist(),
            *(array[start:end] for array in arg_arrays),
        ]
