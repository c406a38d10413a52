"""Remove boilerplate by dropping lines that occur in many documents.

Document frequencies are computed once per distinct line hash and stored in shards, each a minimal
perfect hash over arrays of fingerprints and counts. Documents probe those arrays, so line text is
never shuffled or joined. Lines that occur in only one document need no slot, because a fingerprint
mismatch already marks them as rare. This keeps most of the corpus out of the index.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from chronocite.llm.arrays import counts_to_offsets, make_list_array, make_struct_array
from chronocite.llm.documents import (
    DOC_KEY,
    attach_results,
    map_texts,
    flat_map_texts,
    with_doc_key,
)
from chronocite.llm.perfect_hash import SHARD_COLUMNS, CountShard, build_shard
from chronocite.plans import limits
from chronocite.plans.joins import salt_join_inputs
from chronocite.plans.lineage import Saved, save, save_and_clean_up
from chronocite.plans.rows import aggregate

BROADCAST_BYTES = 2**26
_MIN_SHARDS = 8
_SLICE_BYTES = 2**22
_KEY_DTYPE = np.dtype([("hash", "<i8"), ("fingerprint", "<i8")])
_CLEANED_FIELDS = {
    "text": "binary",
    "n_lines": "bigint",
    "dropped_lines": "array<bigint>",
}


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of the lines that occur in at least ``least_docs`` documents."""

    shards: Saved  # (shard, *SHARD_COLUMNS), about 12.5 bytes per line
    shard_count: int
    least_docs: int

    @classmethod
    def build(cls, docs: DataFrame, least_docs: int = 2) -> "LineIndex":
        """Build the index from ``docs``. Duplicate rows count as separate documents."""
        key_cols = ["hash", "fingerprint"]
        line_keys = flat_map_texts(
            docs, _extract_distinct_keys, "hash bigint, fingerprint bigint", ["doc_id"]
        )
        doc_freqs = save(
            aggregate(line_keys, key_cols, docs="count(1)").where(
                F.col("docs") >= least_docs
            )
        )
        shard_count = max(
            _MIN_SHARDS, doc_freqs.rows // limits.task_rows(docs.sparkSession) + 1
        )
        sharded = doc_freqs.table.withColumn(
            "shard", F.pmod("hash", F.lit(shard_count))
        )
        shards = save(
            sharded.groupBy("shard").applyInArrow(
                _build_shard_table, f"shard long, {SHARD_COLUMNS}"
            )
        )
        doc_freqs.discard()
        return cls(shards, shard_count, least_docs)


def remove_common_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    index: LineIndex | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove every occurrence of the lines that appear in at least ``min_docs`` documents.

    Lines are split on ``\\n`` and compared after stripping ASCII whitespace and lowercasing A-Z.
    Lines with fewer than ``min_chars`` code points after stripping are always kept. Every row is
    returned, even if its ``text`` becomes empty, along with ``n_lines`` (the original line count)
    and ``dropped_lines`` (the zero-based numbers of the removed lines). A null or empty text counts
    as one empty line. Duplicate rows count as separate documents, regardless of their ids.

    ``index`` may be built from a different corpus. It is broadcast if its size is at most
    ``broadcast_bytes``. Otherwise the probes are shuffled to its shards, with the same result.
    """
    spark = docs.sparkSession
    index = index or LineIndex.build(docs, min(2, min_docs))
    if min_docs < max(index.least_docs, 1):
        raise ValueError(
            f"the index knows no line of fewer than {index.least_docs} documents"
        )
    if index.shards.size_bytes <= broadcast_bytes:
        rows = index.shards.table.toArrow().to_pylist()
        shards = spark.sparkContext.broadcast({row.pop("shard"): row for row in rows})
        probe = _BroadcastProbe(shards, index.shard_count, min_docs)
        clean_fn = partial(_probe_and_drop, probe=probe, min_chars=min_chars)
        arg_cols = []
    else:
        probe = partial(_probe_with_shuffle, docs, index, min_docs, min_chars)
        docs = attach_results(docs, save_and_clean_up(spark, probe))
        clean_fn = partial(_drop_lines_by_number, min_chars=min_chars)
        arg_cols = ["dropped_lines"]
    schema = ", ".join(map(" ".join, _CLEANED_FIELDS.items()))
    cleaned = map_texts(clean_fn, schema, *arg_cols, slice_bytes=_SLICE_BYTES)
    columns = {name: cleaned[name] for name in _CLEANED_FIELDS}
    return docs.withColumns(columns | {"text": cleaned["text"].cast("string")})


class _LineBatch:
    """The lines of a batch of texts, flattened into a single list."""

    def __init__(self, texts: list[bytes]) -> None:
        lines_per_text = [text.split(b"\n") for text in texts]
        self.lines = [line for lines in lines_per_text for line in lines]
        self.bounds = counts_to_offsets([len(lines) for lines in lines_per_text])
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.numbers = np.arange(len(self.lines)) - self.bounds[self.owners]

    def keys(self) -> dict[str, np.ndarray]:
        digests = b"".join(
            [xxh3_128_digest(line.strip().lower()) for line in self.lines]
        )
        return {
            name: np.frombuffer(digests, _KEY_DTYPE)[name].copy()
            for name in ("hash", "fingerprint")
        }

    def without(self, common_indices: np.ndarray, min_chars: int) -> pa.StructArray:
        keep_mask = np.ones(len(self.lines), bool)
        for idx in common_indices.tolist():
            keep_mask[idx] = _count_chars(self.lines[idx]) < min_chars
        keep_flags = keep_mask.tolist()
        line_ranges = pairwise(self.bounds.tolist())
        texts = [
            b"\n".join(compress(self.lines[a:b], keep_flags[a:b]))
            for a, b in line_ranges
        ]
        dropped_counts = np.bincount(self.owners[~keep_mask], minlength=len(texts))
        return make_struct_array(
            text=pa.array(texts, pa.binary()),
            n_lines=np.diff(self.bounds),
            dropped_lines=make_list_array(self.numbers[~keep_mask], dropped_counts),
        )


class _BroadcastProbe:
    """Looks up common lines in broadcast shards, loading each shard once per task."""

    def __init__(self, shards: Broadcast, shard_count: int, min_docs: int) -> None:
        self._shards = shards
        self._shard_count = shard_count
        self._min_docs = min_docs
        self._opened: dict[int, CountShard] = {}

    def __call__(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        if not self._opened:
            self._opened = {
                shard_id: CountShard(**row)
                for shard_id, row in self._shards.value.items()
            }
        counts = _counts(self._opened, hashes % self._shard_count, hashes, fingerprints)
        return np.flatnonzero(counts >= self._min_docs)


def _counts(
    shards: Mapping[int, CountShard], shard_ids: np.ndarray, *keys: np.ndarray
) -> np.ndarray:
    counts = np.zeros(len(shard_ids), np.int64)
    for shard_id, shard in shards.items():
        in_shard = shard_ids == shard_id
        counts[in_shard] = shard.counts(*(column[in_shard] for column in keys))
    return counts


def _count_chars(line: bytes) -> int:
    return len(line.strip().decode(errors="replace"))


def _extract_distinct_keys(texts: list[bytes]) -> tuple[np.ndarray, dict]:
    lines = _LineBatch(texts)
    line_keys = pa.table({"owner": lines.owners, **lines.keys()})
    distinct_keys = line_keys.group_by(
        line_keys.column_names, use_threads=False
    ).aggregate([])
    columns = {name: distinct_keys[name].to_numpy() for name in line_keys.column_names}
    return columns.pop("owner"), columns


def _build_shard_table(lines: pa.Table) -> pa.Table:
    arrays = build_shard(
        *(lines[name].to_numpy() for name in ("hash", "fingerprint", "docs"))
    )
    return pa.Table.from_pylist([{"shard": lines["shard"][0].as_py(), **arrays}])


def _probe_and_drop(
    texts: list[bytes], probe: _BroadcastProbe, min_chars: int
) -> pa.Array:
    lines = _LineBatch(texts)
    return lines.without(probe(*lines.keys().values()), min_chars)


def _drop_lines_by_number(
    texts: list[bytes], numbers: pa.ListArray, min_chars: int
) -> pa.Array:
    lines = _LineBatch(texts)
    doc_offsets = np.repeat(lines.bounds[:-1], numbers.value_lengths().fill_null(0))
    return lines.without(doc_offsets + numbers.flatten().to_numpy(), min_chars)


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_docs: int, min_chars: int
) -> DataFrame:
    """Return ``(*DOC_KEY, dropped_lines)``. Hot shards are salted to spread their probes."""

    def extract_probes(texts: list[bytes]) -> tuple[np.ndarray, dict]:
        lines = _LineBatch(texts)
        eligible = np.flatnonzero(
            [_count_chars(line) >= min_chars for line in lines.lines]
        )
        columns = {"line": lines.numbers, **lines.keys()}
        return lines.owners[eligible], {
            name: values[eligible] for name, values in columns.items()
        }

    schema = "line bigint, hash bigint, fingerprint bigint"
    probes = flat_map_texts(with_doc_key(docs), extract_probes, schema, DOC_KEY)
    sharded_probes = save(
        probes.withColumn("shard", F.pmod("hash", F.lit(index.shard_count)))
    ).table
    rows_per_task = limits.task_rows(docs.sparkSession)
    sharded_probes, shards, salted_keys = salt_join_inputs(
        sharded_probes, index.shards.table, ["shard"], rows_per_task
    )
    combined = sharded_probes.unionByName(shards, allowMissingColumns=True).repartition(
        *salted_keys
    )
    hits = combined.sortWithinPartitions("shard", "line").mapInArrow(
        partial(_probe_shards, min_docs=min_docs),
        sharded_probes.select(*DOC_KEY, "line").schema,
    )
    return aggregate(hits, DOC_KEY, dropped_lines="collect_set(line)")


def _probe_shards(
    batches: Iterable[pa.RecordBatch], min_docs: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's probes that match common lines. A shard must directly precede its probes."""
    loaded_shards: dict[int, CountShard] = {}
    for batch in filter(len, batches):
        loaded_shards = {
            key: loaded_shards[key]
            for key in loaded_shards.keys() & {batch["shard"][0].as_py()}
        }
        for row in batch.filter(batch["line"].is_null()).to_pylist():
            arrays = (
                row[name] for name in ("level_bits", "bits", "fingerprints", "counts")
            )
            loaded_shards[row["shard"]] = CountShard(*arrays)
        probes = batch.filter(batch["line"].is_valid())
        keys = (probes[name].to_numpy() for name in ("shard", "hash", "fingerprint"))
        yield probes.select([*DOC_KEY, "line"]).filter(
            _counts(loaded_shards, *keys) >= min_docs
        )
