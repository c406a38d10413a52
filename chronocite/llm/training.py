"""Sample labelled documents for model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronocite.plans.lineage import save

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a document is in the 20% held-out test split, based only on its id."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, columns: Sequence[Column] = ()
) -> DataFrame:
    """Return ``(doc_id, text, *columns, label)`` for up to ``max_rows`` ids, sampled by hash.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, as are labels
    with no matching document. An id with both labels resolves to 0. Rows are deduplicated by id.
    """
    valid_labels = labels.where("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    resolved_labels = save(
        valid_labels.groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    )
    # Only the lowest hashes can be sampled, so filter out the rest before the single-task top-k.
    hash_threshold = (
        2.0**64 * (2 * max_rows + 100) / max(resolved_labels.rows, 1) - 2.0**63
    )
    candidates = resolved_labels.table.where(F.xxhash64("doc_id") <= hash_threshold)
    sampled_labels = candidates.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    sample = docs.select("doc_id", "text", *columns).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    min_row = F.min(F.struct(*sample.columns[1:])).alias("rest")
    return sample.groupBy("doc_id").agg(min_row).select("doc_id", "rest.*")
