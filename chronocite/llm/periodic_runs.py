"""Find and collapse periodic runs: spans in which a word sequence of any length repeats consecutively.

Periods are searched one octave (a range from p up to 2p) at a time. For each octave, a document is
split into overlapping tiles, with *boundaries* spaced so that every run in that octave crosses one.
Two Z-functions give, for all periods in the octave at once, how far each extends before and after a
boundary (based on Main and Lorentz, 1984). Tiles are independent, so a long document can be spread
across many tasks. The resulting fragments are grouped by document and period, and merged into runs.

The cost is proportional to the number of words times the number of octaves, regardless of content.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronocite.llm.arrays import (
    make_binary_array,
    counts_to_offsets,
    concat_ranges,
    make_struct_array,
)
from chronocite.llm.documents import (
    DOC_KEY,
    flat_map_texts_batched,
    join_results,
    map_texts,
    flat_map_texts,
    with_doc_key,
)
from chronocite.llm.intervals import merge_intervals
from chronocite.plans import limits
from chronocite.plans.lineage import save
from chronocite.plans.rows import aggregate

TILE_WORDS = 2**13
# Texts larger than this have their tiles repartitioned across all tasks.
LONG_TEXT_BYTES = 2**20

_TILE = {
    "octave": "bigint",  # shortest period searched; covers periods in [octave, 2 * octave)
    "stride": "bigint",  # number of words between consecutive boundaries
    "start": "bigint",  # index of the tile's first word in the document
    "first_boundary": "bigint",  # relative to ``start``
    "boundaries": "bigint",
}
_FRAGMENT = "period bigint, start bigint, end bigint"
_WORD = np.dtype("<i4")
_NO_WORD = -1
_SPACED_WORD = re.compile(rb"\s*\S+")


@dataclass(frozen=True)
class RunCriteria:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` periods long."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError(f"a run has at least 2 repeats, not {self.min_repeats}")

    def stride(self, octave: int) -> int:
        """Return how many consecutive words must recur one period later in any run of this octave."""
        return max(self.min_words - (2 * octave - 1), (self.min_repeats - 1) * octave)


def find_runs(docs: DataFrame, rule: RunCriteria = RunCriteria()) -> DataFrame:
    """Return ``(doc_id, text_hash, start, length, period)`` for every run, in zero-based word offsets.

    Within a run, words ``period`` apart are identical. The period is minimal and the run cannot be
    extended in either direction. Runs with different periods may overlap or nest. Words are split
    on ASCII whitespace and compared exactly. A null or empty text has no runs, a null id is treated
    as an ordinary value, and runs from duplicate rows are deduplicated.
    """
    texts = with_doc_key(docs)
    text_bytes = F.octet_length("text")
    short_texts = texts.where(text_bytes <= LONG_TEXT_BYTES)
    long_texts = texts.where(text_bytes > LONG_TEXT_BYTES)
    num_partitions = limits.shuffle_partitions(docs.sparkSession)
    tiles = split_into_tiles(long_texts, rule).repartition(
        num_partitions, *DOC_KEY, "octave", "start"
    )
    return merge_fragments(
        find_fragments_locally(short_texts, rule).union(find_tile_fragments(tiles)),
        rule,
    )


def collapse_runs(
    docs: DataFrame, rule: RunCriteria = RunCriteria(), single_spaced: bool = True
) -> DataFrame:
    """Truncate each run in ``docs`` to its first period and join the words with single spaces.

    A word is dropped if it lies beyond the first period of any run that contains it. Every row is
    returned, including duplicates, along with ``runs`` (a sorted array of
    ``(start, period, length)``), ``n_words`` (the original word count) and ``n_dropped``. A null
    text becomes empty.

    If ``single_spaced`` is false, only the whitespace preceding each dropped word is removed, so
    other line breaks and indentation are preserved and a text without runs is unchanged.
    """
    sorted_runs_expr = "array_sort(collect_list(struct(start, period, length)))"
    runs_by_doc = save(aggregate(find_runs(docs, rule), DOC_KEY, runs=sorted_runs_expr))
    collapse_fn = partial(_collapse_batch, single_spaced=single_spaced)
    collapsed = map_texts(
        collapse_fn, "text binary, n_words bigint, n_dropped bigint", "runs"
    )
    # Runs grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    return join_results(docs, runs_by_doc.table.hint("shuffle_hash")).withColumns(
        {
            "text": collapsed["text"].cast("string"),
            "runs": F.coalesce("runs", F.array()),
            **{name: collapsed[name] for name in ("n_words", "n_dropped")},
        }
    )


def split_into_tiles(texts: DataFrame, rule: RunCriteria) -> DataFrame:
    """Split ``(*DOC_KEY, text)`` rows into tiles, with ``words`` encoded as 32-bit integer ids."""
    schema = ", ".join([*map(" ".join, _TILE.items()), "words binary"])
    split_fn = partial(_iter_tiles, rule=rule, tile_words=TILE_WORDS)
    return flat_map_texts_batched(texts, split_fn, schema, DOC_KEY)


def find_tile_fragments(tiles: DataFrame) -> DataFrame:
    """Return ``(*DOC_KEY, period, start, end)`` for fragments whose words all recur one period later."""
    as_texts = tiles.withColumnRenamed("words", "text")
    return flat_map_texts(as_texts, _extract_fragments, _FRAGMENT, DOC_KEY, list(_TILE))


def find_fragments_locally(texts: DataFrame, rule: RunCriteria) -> DataFrame:
    """Tile and search each text in one Python worker, without a shuffle or copying tiles to the JVM."""
    search_fn = partial(_iter_local_fragments, rule=rule, tile_words=TILE_WORDS)
    return flat_map_texts_batched(texts, search_fn, _FRAGMENT, DOC_KEY)


def merge_fragments(fragments: DataFrame, rule: RunCriteria) -> DataFrame:
    """Merge overlapping or adjacent fragments into runs and keep those that satisfy ``rule``."""
    runs = merge_intervals(fragments.distinct(), [*DOC_KEY, "period"]).selectExpr(
        *DOC_KEY, "start", "end - start + period AS length", "period"
    )
    return runs.where(
        f"length >= greatest({rule.min_words}, {rule.min_repeats} * period)"
    )


def z_function(words: list[int], num_shifts: int) -> list[int]:
    """Return the common prefix length of ``words`` and ``words[shift:]`` for shifts below ``num_shifts``."""
    size = len(words)
    z_values, left, right = [size], 0, 0
    for shift in range(1, min(num_shifts, size)):
        match_len = min(z_values[shift - left], right - shift) if shift < right else 0
        if shift + match_len >= right:
            while (
                shift + match_len < size
                and words[match_len] == words[shift + match_len]
            ):
                match_len += 1
            left, right = shift, shift + match_len
        z_values.append(match_len)
    return z_values


def _encode_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words and return their ids along with the word count of each text."""
    tokens = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    word_ids = tokens.values.dictionary_encode().indices.to_numpy()
    return word_ids[is_word], np.diff(
        counts_to_offsets(is_word)[tokens.offsets.to_numpy()]
    )


def _iter_tiles(
    texts: list[bytes], rule: RunCriteria, tile_words: int
) -> Iterator[tuple[np.ndarray, dict]]:
    words, word_counts = _encode_words(texts)
    offsets = counts_to_offsets(word_counts)
    octave = 1
    while len(
        eligible_docs := np.flatnonzero(word_counts >= rule.min_repeats * octave)
    ):
        stride = rule.stride(octave)
        core_size = stride * max(1, tile_words // stride)
        tile_counts = -(-word_counts[eligible_docs] // core_size)
        doc_indices = np.repeat(eligible_docs, tile_counts)
        core_starts = concat_ranges(np.zeros_like(tile_counts), tile_counts, core_size)
        starts = np.maximum(core_starts - stride, 0)
        sizes = (
            np.minimum(core_starts + core_size + 2 * octave, word_counts[doc_indices])
            - starts
        )
        content = words[concat_ranges(offsets[doc_indices] + starts, sizes)].astype(
            _WORD, copy=False
        )
        yield doc_indices, {
            "octave": np.full(len(doc_indices), octave),
            "stride": np.full(len(doc_indices), stride),
            "start": starts,
            "first_boundary": core_starts - starts,
            "boundaries": -(
                -np.minimum(core_size, word_counts[doc_indices] - core_starts) // stride
            ),
            "words": make_binary_array(
                content, _WORD.itemsize * counts_to_offsets(sizes)
            ),
        }
        octave *= 2


def _iter_local_fragments(
    texts: list[bytes], rule: RunCriteria, tile_words: int
) -> Iterator[tuple[np.ndarray, dict]]:
    for doc_indices, tiles in _iter_tiles(texts, rule, tile_words):
        tile_indices, fragments = _extract_fragments(
            tiles["words"].to_pylist(), *map(tiles.get, _TILE)
        )
        if len(tile_indices):
            yield doc_indices[tile_indices], fragments


def _extract_fragments(
    tiles: list[bytes], *columns: pa.Array | np.ndarray
) -> tuple[np.ndarray, dict]:
    octaves, strides, starts, first_boundaries, boundary_counts = map(
        np.asarray, columns
    )
    words = np.frombuffer(b"".join(tiles), _WORD)
    offsets = counts_to_offsets([len(tile) // _WORD.itemsize for tile in tiles])
    tile_indices = np.repeat(np.arange(len(tiles)), boundary_counts)
    boundary_indices = concat_ranges(np.zeros_like(boundary_counts), boundary_counts)
    boundaries = (offsets[:-1] + first_boundaries)[
        tile_indices
    ] + boundary_indices * strides[tile_indices]
    candidates = _prefilter_boundaries(
        words, boundaries, octaves[tile_indices], strides[tile_indices]
    )
    fragments = []
    for tile, boundary in zip(
        tile_indices[candidates].tolist(), boundaries[candidates].tolist(), strict=True
    ):
        octave = int(octaves[tile])
        stride = int(strides[tile])
        before = words[max(boundary - stride, offsets[tile]) : boundary].tolist()
        after = words[
            boundary : min(boundary + stride + 2 * octave, offsets[tile + 1])
        ].tolist()
        doc_position = int(starts[tile] + boundary - offsets[tile])
        for period, backward_len, forward_len in _find_crossing_periods(
            before, after, octave, stride
        ):
            fragments.append(
                (tile, period, doc_position - backward_len, doc_position + forward_len)
            )
    tile_indices, *fields = np.array(fragments, np.int64).reshape(-1, 4).T
    return tile_indices, dict(zip(("period", "start", "end"), fields, strict=True))


def _prefilter_boundaries(
    words: np.ndarray, boundaries: np.ndarray, octaves: np.ndarray, strides: np.ndarray
) -> np.ndarray:
    """Return the indices of boundaries that a run may cross, based on a few cheap comparisons.

    This skips the Z-functions for nearly all boundaries in ordinary prose. It relies on the fact
    that a run crossing a boundary stays periodic for half a stride on at least one side.
    """
    candidates = np.repeat(np.arange(len(boundaries)), octaves)
    shifted = concat_ranges(boundaries + octaves, octaves)
    is_repeat = np.repeat(words[boundaries], octaves) == words.take(
        shifted, mode="clip"
    )
    candidates, shifted = candidates[is_repeat], shifted[is_repeat]
    positions = boundaries[candidates]
    half_stride = (strides[candidates] + 1) // 2

    def matches_at(offset: np.ndarray | int) -> np.ndarray:
        return words.take(positions + offset, mode="clip") == words.take(
            shifted + offset, mode="clip"
        )

    forward_match = matches_at(half_stride - 1) & matches_at(half_stride // 2)
    backward_match = (
        matches_at(-half_stride) & matches_at(-half_stride // 2) & matches_at(-1)
    )
    return np.unique(candidates[forward_match | backward_match])


def _find_crossing_periods(
    before: list[int], after: list[int], octave: int, stride: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each period that holds for a stride across a boundary, with its match length on each side."""
    forward_z = z_function(after, 2 * octave)
    max_period = len(forward_z) - 1
    pattern = before[::-1]
    reversed_words = [*pattern, _NO_WORD, *reversed(after[:max_period]), *pattern]
    boundary = len(pattern) + 1 + max_period
    backward_z = z_function(reversed_words, boundary - octave + 1)
    root_period = 1
    for period in range(octave, max_period + 1):
        while root_period < period and root_period + forward_z[root_period] < period:
            root_period += 1
        is_multiple = root_period < period and period % root_period == 0
        backward_len = backward_z[boundary - period]
        forward_len = forward_z[period]
        if forward_len and backward_len + forward_len >= stride and not is_multiple:
            yield period, backward_len, forward_len


def _collapse_batch(
    texts: list[bytes], runs: pa.ListArray, single_spaced: bool
) -> pa.Array:
    collapsed, n_words, n_dropped = [], [], []
    for text, doc_runs in zip(texts, runs.to_pylist(), strict=True):
        stripped = text.rstrip()
        kept_words = words = (
            stripped.split() if single_spaced else _SPACED_WORD.findall(stripped)
        )
        if doc_runs:
            keep_mask = np.ones(len(words), bool)
            for run in doc_runs:
                keep_mask[
                    run["start"] + run["period"] : run["start"] + run["length"]
                ] = False
            kept_words = list(compress(words, keep_mask.tolist()))
        collapsed.append(
            b" ".join(kept_words)
            if single_spaced
            else b"".join(kept_words) + text[len(stripped) :]
        )
        n_words.append(len(words))
        n_dropped.append(len(words) - len(kept_words))
    return make_struct_array(
        text=pa.array(collapsed, pa.binary()), n_words=n_words, n_dropped=n_dropped
    )
