"""Pack documents into fixed-length training sequences using first-fit decreasing.

A document is split only if it exceeds the sequence length. The chunks are randomly partitioned into
groups of bounded size and each group is packed independently, so no task holds more than one group
at a time and input order does not determine which chunks share a sequence.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronocite.llm.arrays import make_binary_array, counts_to_offsets, concat_ranges
from chronocite.llm.documents import flat_map_texts
from chronocite.llm.tokenizing import Encoder
from chronocite.plans.joins import HotKeys
from chronocite.plans.lineage import save

ID_BYTES = 4
GROUP_TOKENS = 2**23
_SLICE_BYTES = 2**22


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the token ids into chunks.

    Returns ``(doc_id, start, length, doc_tokens, ids)``. Every chunk except a document's last has
    ``capacity`` tokens, stored in ``ids`` as little-endian unsigned 32-bit integers. A null or
    empty text yields only the end id. Rows with null or duplicate ids are chunked as usual, and
    other columns are ignored.
    """
    chunk_fn = partial(
        _tokenize_and_chunk,
        encoder=Encoder(tokenizer_path),
        capacity=capacity,
        end_id=end_id,
    )
    schema = "start bigint, length bigint, doc_tokens bigint, ids binary"
    return flat_map_texts(docs, chunk_fn, schema, ["doc_id"], slice_bytes=_SLICE_BYTES)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 1024,
    group_tokens: int = GROUP_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``(doc_id, start, length)`` row.

    Chunks in a sequence are contiguous from offset 0. Each group holds about ``group_tokens``
    tokens; larger groups pack more tightly. Ties in length are broken by id and start, so with
    distinct ids the result depends only on the rows and the ``seed``. Chunks with null or duplicate
    ids are all packed, and are spread across groups if there are many. Other columns are carried
    through the shuffle, so drop any that are not needed.
    """
    saved = save(
        chunks.drop("sequence_id", "offset"),
        tokens="coalesce(sum(length), 0)",
        misfits=f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {capacity})",
    )
    if saved.metrics["misfits"]:
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    num_groups = saved.metrics["tokens"] // group_tokens + 1
    keyed = _assign_random_keys(
        saved.table, seed, most_alike=group_tokens // capacity + 1
    )
    # Sequence ids in a group start at the group id and increase in steps of ``num_groups``.
    partitioned = keyed.withColumns(
        {
            "sequence_id": F.pmod("sequence_id", F.lit(num_groups)),
            "offset": F.lit(None).cast("bigint"),
        }
    )
    return partitioned.groupBy("sequence_id").applyInArrow(
        lambda group: _pack_group(group, capacity, num_groups), partitioned.schema
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks into ``(sequence_id, length, boundaries, ids)``.

    ``boundaries`` holds the start offset of each chunk. A sequence is padded to ``capacity`` unless
    its ``length`` is a power of two, which a trainer can batch without padding. If any chunk has
    null ``ids``, so does its sequence. Chunks are not deduplicated: one that is passed twice at the
    same offset appears twice, although :func:`pack_chunks` never produces such input.
    """
    chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    length = F.sum("length")
    pad_length = F.when(F.bit_count(length) == 1, 0).otherwise(capacity - length)
    padding = F.array_repeat(
        F.lit(pad_id.to_bytes(ID_BYTES, "little")), pad_length.cast("int")
    )
    ids = F.aggregate(
        F.concat(chunks["ids"], padding), F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return packed.groupBy("sequence_id").agg(
        length.alias("length"), chunks["offset"].alias("boundaries"), ids.alias("ids")
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item in the first bin that fits it and return the bin indices and offsets.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in
    its subtree, so finding and updating a bin take logarithmic time.
    """
    num_leaves = 1 << (len(lengths) - 1).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1 and free_space[node // 2] > (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets


def _tokenize_and_chunk(
    texts: list[bytes], encoder: Encoder, capacity: int, end_id: int
) -> tuple[np.ndarray, dict]:
    encoded = encoder.encode(texts)
    ids = np.concatenate(
        [part for token_ids in encoded for part in (token_ids, np.uint32([end_id]))]
    )
    doc_tokens = np.array([len(token_ids) + 1 for token_ids in encoded])
    chunk_counts = (doc_tokens + capacity - 1) // capacity
    doc_indices = np.repeat(np.arange(len(texts)), chunk_counts)
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts, step=capacity)
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    return doc_indices, {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "ids": make_binary_array(
            ids.astype("<u4", copy=False), ID_BYTES * counts_to_offsets(lengths)
        ),
    }


def _assign_random_keys(chunks: DataFrame, seed: int, most_alike: int) -> DataFrame:
    """Add a pseudorandom key as ``sequence_id`` to ``chunks``, which must already be saved.

    Chunks with the same id, start and length hash to the same key. Keys shared by more than
    ``most_alike`` chunks are salted with the row's position in the saved table, which is stable
    across task retries.
    """
    hash_key = F.xxhash64(F.lit(seed), "doc_id", "start", "length")
    hot_keys = HotKeys.find(chunks.select(hash_key.alias("lot")), ["lot"], most_alike)
    if not hot_keys:
        return chunks.withColumn("sequence_id", hash_key)
    hot_keys_df = F.broadcast(hot_keys.parts.table)
    salted_key = F.xxhash64(hash_key, F.monotonically_increasing_id())
    random_key = (
        F.when(hot_keys_df["lot"].isNull(), hash_key)
        .otherwise(salted_key)
        .alias("sequence_id")
    )
    return chunks.join(hot_keys_df, hash_key == hot_keys_df["lot"], "left").select(
        chunks["*"], random_key
    )


def _pack_group(chunks: pa.Table, capacity: int, num_groups: int) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
    ]
    chunks = chunks.sort_by(sort_keys)
    bins, offsets = first_fit(chunks["length"].to_pylist(), capacity)
    sequence_ids = chunks["sequence_id"].to_numpy() + num_groups * np.array(
        bins, np.int64
    )
    packed = chunks.drop_columns(["sequence_id", "offset"])
    return packed.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )
