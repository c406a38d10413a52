"""Remove passages that already appear in an earlier document, using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects one anchor for every window of words: the
half-window n-gram with the minimum hash. Identical windows have the same anchor at the same offset,
so joining on anchors finds every repeat. Only about one word in thirteen starts an anchor, and only
anchors shared by at least two documents are processed further.

The *context* of an anchor occurrence is the span of all windows that selected it; its hash is the
``setting`` column. Occurrences with identical contexts match in full, so the earliest represents
the group. If an anchor has several contexts, each is joined only to the earliest rather than to all
others, and the match is extended in both directions. A window that extends past the match may still
duplicate one in a third document, so these few windows are then joined on their full hash.

Every join uses the same plan at all data sizes and splits hot keys based on their exact counts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronocite.llm.arrays import (
    make_binary_array,
    counts_to_offsets,
    mix,
    concat_ranges,
    make_struct_array,
)
from chronocite.llm.documents import DOC_KEY, map_texts, flat_map_texts, with_doc_key
from chronocite.llm.intervals import merge_intervals
from chronocite.llm.words import Words, find_word_offsets
from chronocite.plans import limits
from chronocite.plans.joins import skew_join_by_counts, save_with_key_counts
from chronocite.plans.lineage import (
    prompt_shuffle_cleanup,
    save,
    save_bucketed,
    save_and_clean_up,
)
from chronocite.plans.rows import aggregate

_HASH_BYTES = 8
# An anchor occurrence, with the number of context words on either side.
_OCCURRENCE_COLUMNS = ("anchor", "setting", "position", "before", "after")
# A match of ``length`` words that starts ``lead`` words before an anchor.
_MATCH_COLUMNS = ("lead", "length", "source_doc_id", "source_start")


def find_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return ``(doc_id, text_hash, start, end, source_doc_id, source_start)`` per maximal repeat.

    A repeat is a range ``[start, end)`` of at least ``min_words`` words that also appears in a
    document with a smaller id. Every duplicated window is covered by a repeat that references its
    earliest source. Words are split on ASCII whitespace and compared by 64-bit hashes. Rows with a
    null id are ignored, and rows that share an id are not matched against each other.
    """
    spark = docs.sparkSession
    texts = with_doc_key(docs).where("doc_id IS NOT NULL")
    with prompt_shuffle_cleanup(spark):
        return save_and_clean_up(
            spark, lambda: _chain_matches(_find_matches(texts, min_words))
        ).table


def remove_repeats(
    docs: DataFrame, min_words: int = 50, single_spaced: bool = False
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``docs``, keeping the first occurrence.

    Every row is returned, with ``n_words`` (counted before removal) and ``n_removed``. Each word is
    removed along with its trailing whitespace. The remaining text is unchanged, unless
    ``single_spaced`` is set to normalize its whitespace; null text becomes empty. ``repeats`` lists
    the removed ``(start, end)`` word ranges and is null if there are none. The texts are shuffled
    once, into buckets by id.
    """
    spark = docs.sparkSession
    # Salt the key with the input partition id so that heavily duplicated rows do not cause skew.
    salted_hash = F.xxhash64("text", F.spark_partition_id()).alias("text_hash")
    keyed = docs.select("doc_id", salted_hash, F.struct("*").alias("doc"))
    n_partitions = max(limits.shuffle_partitions(spark), docs.rdd.getNumPartitions())
    n_buckets = limits.bucket_count(spark, n_partitions)
    with prompt_shuffle_cleanup(spark):
        bucketed = save_bucketed(
            keyed.repartition(n_buckets, *DOC_KEY), DOC_KEY, n_buckets
        ).table
        texts = bucketed.select(*DOC_KEY, "doc.text").where("doc_id IS NOT NULL")
        repeats = save_and_clean_up(
            spark, lambda: _group_repeats_by_document(_find_matches(texts, min_words))
        ).table
    joined = bucketed.join(repeats.hint("shuffle_hash"), list(DOC_KEY), "left")
    annotated = joined.select(
        F.col("doc").withField("repeats", F.col("repeats")).alias("doc")
    )
    schema = "text binary, n_words bigint, n_removed bigint"
    cleaned = map_texts(
        partial(_remove_spans, single_spaced=single_spaced), schema, "repeats"
    )
    counts = {name: cleaned[name] for name in ("n_words", "n_removed")}
    return annotated.select("doc.*").withColumns(
        {"text": cleaned["text"].cast("string"), **counts}
    )


def _seed_length(min_words: int) -> int:
    return (min_words + 1) // 2


def _group_repeats_by_document(matches: DataFrame) -> DataFrame:
    spans_sql = "sort_array(collect_set(struct(start, end)))"
    return aggregate(_chain_matches(matches), DOC_KEY, repeats=spans_sql)


def _find_matches(texts: DataFrame, min_words: int) -> DataFrame:
    """Return overlapping matches that cover every window also found in an earlier document."""
    occurrences = save_and_clean_up(
        texts.sparkSession, lambda: _find_shared_occurrences(texts, min_words)
    ).table
    earliest_sql = (
        "min(struct(doc_id, position, text_hash, anchor, before, after, is_varied))"
    )
    contexts = aggregate(occurrences, ["setting"], uses="count(1)", first=earliest_sql)
    contexts = save(contexts.select("setting", "uses", "first.*")).table
    full_match_exprs = (
        "before",
        f"before + {_seed_length(min_words)} + after",
        "doc_id",
        "position - before",
    )
    full_matches = contexts.selectExpr("setting", "uses", *full_match_exprs).toDF(
        "setting", "uses", *_MATCH_COLUMNS
    )
    varied_contexts = _with_context(texts, contexts.where("is_varied"), min_words)
    matches_by_context = aggregate(
        full_matches.unionByName(
            _extend_matches(varied_contexts, min_words), allowMissingColumns=True
        ),
        ["setting"],
        uses="max(uses)",
        matches=f"collect_list(struct({', '.join(_MATCH_COLUMNS)}))",
    )
    positions = occurrences.select(*DOC_KEY, "setting", "position")
    joined = skew_join_by_counts(
        positions, save_with_key_counts(matches_by_context), "setting"
    )
    matches = joined.selectExpr("*", "inline(matches)").where("source_doc_id < doc_id")
    span_exprs = "position - lead AS start", "position - lead + length AS end"
    return matches.selectExpr(*DOC_KEY, *span_exprs, "source_doc_id", "source_start")


def _find_shared_occurrences(texts: DataFrame, min_words: int) -> DataFrame:
    """Return ``(*DOC_KEY, *_OCCURRENCE_COLUMNS, is_varied)`` for anchors in multiple documents."""
    schema = ", ".join(f"{name} bigint" for name in _OCCURRENCE_COLUMNS)
    occurrences = save(
        flat_map_texts(
            texts, partial(_extract_occurrences, min_words=min_words), schema, DOC_KEY
        )
    ).table
    anchors = aggregate(
        occurrences,
        ["anchor"],
        uses="count(1)",
        is_shared="min(doc_id) < max(doc_id)",
        is_varied="min(setting) < max(setting)",
    )
    # A hot anchor must be split to avoid skew even if it occurs in only one document.
    shared_or_hot = anchors.where(
        f"is_shared OR uses > {limits.hot_key_rows(texts.sparkSession)}"
    )
    return (
        skew_join_by_counts(occurrences, save_with_key_counts(shared_or_hot), "anchor")
        .where("is_shared")
        .drop("is_shared")
    )


def _with_context(texts: DataFrame, sites: DataFrame, min_words: int) -> DataFrame:
    """Return ``(doc_id, *_OCCURRENCE_COLUMNS)`` with word hashes in ``before`` and ``after``."""
    occurrences_by_doc = aggregate(
        sites, DOC_KEY, sites=f"collect_list(struct({', '.join(_OCCURRENCE_COLUMNS)}))"
    )
    matched_docs = texts.join(
        occurrences_by_doc.hint("shuffle_hash"), list(DOC_KEY)
    ).dropDuplicates(list(DOC_KEY))
    schema = (
        "anchor bigint, setting bigint, position bigint, before binary, after binary"
    )
    extract_hashes = partial(_extract_context_hashes, seed=_seed_length(min_words))
    return save(
        flat_map_texts(matched_docs, extract_hashes, schema, ["doc_id"], ["sites"])
    ).table


def _extend_matches(sites: DataFrame, min_words: int) -> DataFrame:
    """Return ``(setting, *_MATCH_COLUMNS)`` for matches with earlier contexts of an anchor."""
    seed_length = _seed_length(min_words)
    flank_length = min_words - seed_length
    earliest_sql = "min(struct(doc_id, position, before, after))"
    sources = save_with_key_counts(
        aggregate(sites, ["anchor"], uses="count(1)", source=earliest_sql)
    )
    compared = skew_join_by_counts(sites, sources, "anchor").selectExpr(
        "*",
        f"{_common_prefix_length_sql('before', 'source.before')} AS backward",
        f"{_common_prefix_length_sql('after', 'source.after')} AS forward",
    )
    # Each window of an occurrence is identified by how many of its words precede the anchor.
    windows_sql = f"sequence({flank_length} - {_count('after')}, {_count('before')})"
    unmatched_sql = f"filter({windows_sql}, lead -> lead > backward OR {flank_length} - lead > forward)"
    flank_exprs = _hash_prefix_sql("before", "lead"), _hash_prefix_sql(
        "after", f"{flank_length} - lead"
    )
    window_hash_sql = f"xxhash64(anchor, lead, {', '.join(flank_exprs)})"
    extended = compared.selectExpr(
        "doc_id",
        "setting",
        "position",
        "backward AS lead",
        f"backward + {seed_length} + forward AS length",
        "source.doc_id AS source_doc_id",
        "source.position - backward AS source_start",
        f"transform({unmatched_sql}, lead -> struct(lead, {window_hash_sql} AS hash)) AS rest",
    )
    extended = save(extended).table

    unmatched_windows = extended.selectExpr(
        "doc_id", "setting", "position", "inline(rest)"
    )
    first_window_sql = "min(struct(doc_id, position - lead AS start))"
    duplicate_windows = aggregate(
        unmatched_windows, ["hash"], uses="count(1)", source=first_window_sql
    ).where("uses > 1")
    window_matches = skew_join_by_counts(
        unmatched_windows, save_with_key_counts(duplicate_windows), "hash"
    ).selectExpr(
        "doc_id",
        "setting",
        "position",
        "lead",
        str(min_words),
        "source.doc_id",
        "source.start",
    )
    matches = extended.drop("rest").union(window_matches)
    valid_matches = matches.where(f"source_doc_id < doc_id AND length >= {min_words}")
    return valid_matches.select("setting", *_MATCH_COLUMNS)


def _count(hashes: str) -> str:
    return f"(length({hashes}) DIV {_HASH_BYTES})"


def _hash_prefix_sql(hashes: str, count: str) -> str:
    return f"substr({hashes}, 1, int({_HASH_BYTES} * ({count})))"


def _common_prefix_length_sql(left: str, right: str) -> str:
    """Return SQL for the common prefix length, in words, of two strings of word hashes."""
    prefixes_equal = (
        f"{_hash_prefix_sql(left, 'count')} = {_hash_prefix_sql(right, 'count')}"
    )
    longest_prefix = (
        f"array_max(filter(sequence(0, {_count(left)}), count -> {prefixes_equal}))"
    )
    return f"if({left} = {right}, {_count(left)}, {longest_prefix})"


def _chain_matches(matches: DataFrame) -> DataFrame:
    """Merge matches that are contiguous in both documents."""
    with_shift = matches.selectExpr("*", "source_start - start AS shift")
    return merge_intervals(with_shift, [*DOC_KEY, "source_doc_id", "shift"]).selectExpr(
        *DOC_KEY, "start", "end", "source_doc_id", "start + shift AS source_start"
    )


def _winnow(
    words: Words, ngram_hashes: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor's start position and the first and last windows that selected it."""
    minima = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    width = 1
    n_candidates = min_words - _seed_length(min_words) + 1
    while step := min(width, n_candidates - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    _, window_starts = words.windows(min_words)
    anchor_starts = (minima[window_starts] & 0xFFFFFFFF).view(np.int64)
    first_indices = np.flatnonzero(np.diff(anchor_starts, prepend=-1))
    last_indices = np.flatnonzero(np.diff(anchor_starts, append=-1))
    return (
        anchor_starts[first_indices],
        window_starts[first_indices],
        window_starts[last_indices],
    )


def _extract_occurrences(texts: list[bytes], min_words: int) -> tuple[np.ndarray, dict]:
    words = Words.of(texts)
    seed_length = _seed_length(min_words)
    ngram_hashes = words.grams(seed_length)
    positions, first_windows, last_windows = _winnow(words, ngram_hashes, min_words)
    before = positions - first_windows
    after = last_windows + min_words - seed_length - positions
    # Neither side is longer than an anchor, so three n-grams of that length cover the context.
    left = mix(ngram_hashes[positions - before] + before.view(np.uint64))
    right = mix(ngram_hashes[positions + after] + after.view(np.uint64))
    context_hashes = mix(mix(left + ngram_hashes[positions]) + right)
    columns = ngram_hashes[positions].view(np.int64), context_hashes.view(np.int64)
    doc_indices = words.owners(positions)
    return doc_indices, dict(
        zip(
            _OCCURRENCE_COLUMNS,
            (*columns, positions - words.bounds[doc_indices], before, after),
            strict=True,
        )
    )


def _extract_context_hashes(
    texts: list[bytes], sites: pa.ListArray, seed: int
) -> tuple[np.ndarray, dict]:
    """Return the word hashes on either side of each anchor occurrence, nearest first."""
    words = Words.of(texts)
    occurrences = sites.flatten()
    columns = {name: occurrences.field(name).to_numpy() for name in _OCCURRENCE_COLUMNS}
    doc_indices = np.repeat(np.arange(len(texts)), sites.value_lengths())
    positions = words.bounds[doc_indices] + columns["position"]
    for side, starts, step in (
        ("before", positions - 1, -1),
        ("after", positions + seed, 1),
    ):
        hashes = words.hashes[concat_ranges(starts, columns[side], step)]
        columns[side] = make_binary_array(
            hashes, _HASH_BYTES * counts_to_offsets(columns[side])
        )
    return doc_indices, columns


def _remove_spans(
    texts: list[bytes], repeats: pa.ListArray, single_spaced: bool
) -> pa.Array:
    cleaned_texts, n_words, n_removed = [], [], []
    for text, spans in zip(texts, repeats.to_pylist(), strict=True):
        words = text.split()
        n_words.append(len(words))
        if spans:
            word_offsets = np.append(find_word_offsets(text)[0], len(text))
            segments, cursor = [], 0
            for span in spans:
                segments.append(text[cursor : word_offsets[span["start"]]])
                cursor = max(cursor, word_offsets[span["end"]])
            text = b"".join([*segments, text[cursor:]])
            words = text.split()
        cleaned_texts.append(b" ".join(words) if single_spaced else text)
        n_removed.append(n_words[-1] - len(words))
    return make_struct_array(
        text=pa.array(cleaned_texts, pa.binary()), n_words=n_words, n_removed=n_removed
    )
