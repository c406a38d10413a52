"""Score text quality with a factorization machine over word, structure and metadata features.

The model is trained on a bounded sample split into shards. Each shard updates the shared parameters
in its own task, and the results are averaged after every round (McDonald, Hall and Mann, 2010).
Scoring is a single scan with no shuffle; the model has a fixed size of about 1 MB.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from chronocite.llm import factorization, text_statistics
from chronocite.llm.arrays import counts_to_offsets, make_list_array, make_struct_array
from chronocite.llm.documents import map_texts
from chronocite.llm.factorization import SparseRows
from chronocite.llm.training import sample_labelled_docs
from chronocite.llm.words import Words
from chronocite.plans.lineage import save

MAX_TRAINING_ROWS = 20_000
WORD_BITS = 15
METADATA_BUCKETS = 2**10
_SHARD_ROWS = 2_560
_MAX_Z_SCORE = 4

# Feature vector layout: structure signals, bias term, metadata buckets, word buckets.
_NUM_SIGNALS = len(text_statistics.SIGNALS)
_METADATA_OFFSET = _NUM_SIGNALS + 1
_WORD_OFFSET = _METADATA_OFFSET + METADATA_BUCKETS
_NUM_FEATURES = _WORD_OFFSET + 2**WORD_BITS


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``centers`` and ``spreads`` standardize the structure signals."""

    parameters: np.ndarray
    centers: np.ndarray
    spreads: np.ndarray
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability of label 1.

        The score depends only on the text and the ``metadata`` columns, so every row gets one. Null
        text is treated as empty, and null metadata is treated as a regular value.
        """

        def predict_batch(texts: list[bytes], metadata: pa.ListArray) -> pa.Array:
            rows = self.standardize(_extract_features(texts, metadata))
            return pa.array(factorization.predict(self.parameters, rows))

        buckets = _hash_metadata(docs, self.metadata)
        return docs.withColumn("score", map_texts(predict_batch, "double", buckets))

    def standardize(self, rows: SparseRows) -> SparseRows:
        """Standardize the signals and scale them to roughly the same norm as the word features."""
        positions = counts_to_offsets(rows.counts)[:-1, None] + np.arange(_NUM_SIGNALS)
        z_scores = (rows.values[positions] - self.centers) / self.spreads
        values = rows.values.copy()
        values[positions] = (
            z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) / _NUM_SIGNALS**0.5
        )
        return rows._replace(values=values)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = MAX_TRAINING_ROWS,
    num_factors: int = 8,
    rounds: int = 5,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on up to ``max_rows`` documents labelled 0 or 1 in ``labels(doc_id, label)``.

    ``metadata`` lists extra feature columns. Numeric columns are bucketed by order of magnitude and
    all others are treated as categorical. If there are no usable labels, every score is 0.5.
    """
    buckets = _hash_metadata(docs, metadata).alias("buckets")
    features = map_texts(
        _extract_feature_structs, "indices array<int>, values array<float>", "buckets"
    )
    sample = sample_labelled_docs(docs, labels, max_rows, [buckets])
    signal_exprs = [f"features.values[{i}]" for i in range(_NUM_SIGNALS)]
    examples = save(
        sample.select("doc_id", "label", features.alias("features")),
        **{
            f"center {i}": f"coalesce(avg({expr}), 0)"
            for i, expr in enumerate(signal_exprs)
        },
        **{
            f"spread {i}": f"greatest(stddev({expr}), 0.05D)"
            for i, expr in enumerate(signal_exprs)
        },
    )
    means, stddevs = (
        np.array([examples.metrics[f"{stat} {i}"] for i in range(_NUM_SIGNALS)])
        for stat in ("center", "spread")
    )
    parameters = factorization.init_parameters(_NUM_FEATURES, num_factors, seed) * (
        examples.rows > 0
    )
    model = QualityModel(parameters, means, stddevs, tuple(metadata))
    shard = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id"), F.lit(examples.rows // _SHARD_ROWS + 1)
    )
    for round_index in range(rounds if examples.rows else 0):
        model = _train_round(
            model, examples.table.withColumn("shard", shard), seed + round_index
        )
    examples.discard()
    return model


def _train_round(model: QualityModel, examples: DataFrame, seed: int) -> QualityModel:
    """Train for roughly one epoch on each shard, then average the resulting parameters."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        indices, values = shard["features"].combine_chunks().flatten()
        columns = indices.value_lengths(), indices.flatten(), values.flatten()
        rows = model.standardize(SparseRows(*(column.to_numpy() for column in columns)))
        labels = shard["label"].to_numpy()
        steps = _SHARD_ROWS // factorization.BATCH_ROWS
        updated_params = factorization.train_adagrad(
            model.parameters, rows, labels, steps, seed
        )
        return pa.table(
            {"shard": shard["shard"][:1], "parameters": [updated_params.tobytes()]}
        )

    params_df = examples.groupBy("shard").applyInArrow(
        train_shard, "shard bigint, parameters binary"
    )
    shard_params = [
        np.frombuffer(row.parameters, np.float32) for row in sorted(params_df.collect())
    ]
    return replace(
        model, parameters=np.mean(shard_params, axis=0).reshape(model.parameters.shape)
    )


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    def hash_column(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.floor(F.asinh(value))
        return F.pmod(
            F.hash(F.lit(name), value.cast("string")), F.lit(METADATA_BUCKETS)
        )

    return F.array(*map(hash_column, metadata)).cast("array<int>")


def _extract_features(texts: list[bytes], metadata: pa.ListArray) -> SparseRows:
    """Build sparse features, weighting words by sqrt(relative frequency) to normalize for length."""
    num_docs, words = len(texts), Words.of(texts)
    keys = np.repeat(np.arange(num_docs) << WORD_BITS, words.counts())
    keys |= (words.hashes >> (64 - WORD_BITS)).view(np.int64)
    keys, term_counts = np.unique(keys, return_counts=True)
    doc_indices = keys >> WORD_BITS
    distinct_counts = np.bincount(doc_indices, minlength=num_docs)
    word_indices = _WORD_OFFSET + (keys & 2**WORD_BITS - 1)
    word_values = np.sqrt(term_counts / words.counts()[doc_indices]).astype(np.float32)

    signals = text_statistics.compute_signal_matrix(text_statistics.count(texts, words))
    buckets = _METADATA_OFFSET + metadata.flatten().to_numpy().reshape(num_docs, -1)
    indices = np.hstack([np.tile(np.arange(_METADATA_OFFSET), (num_docs, 1)), buckets])
    values = np.hstack(
        [np.log1p(np.sqrt(signals)), np.ones((num_docs, 1 + buckets.shape[1]))]
    )
    insert_positions = np.repeat(
        counts_to_offsets(distinct_counts)[:-1], indices.shape[1]
    )
    return SparseRows(
        distinct_counts + indices.shape[1],
        np.insert(word_indices, insert_positions, indices.ravel()),
        np.insert(word_values, insert_positions, values.ravel()),
    )


def _extract_feature_structs(texts: list[bytes], metadata: pa.ListArray) -> pa.Array:
    counts, indices, values = _extract_features(texts, metadata)
    return make_struct_array(
        indices=make_list_array(indices.astype(np.int32), counts),
        values=make_list_array(values, counts),
    )
