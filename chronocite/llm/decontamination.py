"""Find benchmark passages in training text, even where a few of their words were changed.

A spaced seed hashes the tokens under the ones of a fixed mask and ignores those under its zeros
(Ma, Tromp and Li, 2002). The masks are chosen so that wherever the allowed substitutions fall in a
window, some mask fits around them. Seeds of both sides are joined, and each hit is verified on the
window around it.

A Bloom filter of bounded size drops nearly all seeds of the training text before the join, so the
shuffle follows the contamination and not the corpus. It never drops a hit. Only distinct windows
are joined, so a passage in many documents and many items is compared once.

A template can give one seed to many different windows. Such a *crowded* seed is refined by all
masks that ignore just as many tokens as may differ. Windows that agree under one of these match for
certain and count as one passage, so no window ever meets more than a fixed number of others.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronocite.llm.arrays import GOLDEN_RATIO_64, make_list_array, mix, concat_ranges
from chronocite.llm.documents import (
    DOC_KEY,
    attach_results,
    flat_map_texts_batched,
    flat_map_texts,
    with_doc_key,
)
from chronocite.llm.intervals import merge_intervals
from chronocite.llm.words import ALPHANUMERIC_TABLE, Words
from chronocite.plans.joins import grid_join, lookup
from chronocite.plans.lineage import Saved, save, save_and_clean_up
from chronocite.plans.rows import aggregate

MOST_FILTER_WORDS = 2**22
# A seed of more distinct benchmark windows than this is crowded.
MOST_WINDOWS = 16
# Where a seed has the six bits that name each of its four bits in a word of the filter.
_FILTER_SHIFTS = (40, 46, 52, 58)
# The scripts that are written without spaces between words.
_UNSPACED = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")
_WINDOW = "start bigint, tokens array<bigint>"


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap is ``window`` tokens in a row of which at most ``substitutions`` differ.

    An item shorter than that has to match whole, with fewer substitutions or none.
    """

    masks: tuple[str, ...] = ("111010011", "1111011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if not self._finds_all(self.window, self.substitutions):
            raise ValueError(
                "these masks would miss some overlaps with that many substitutions"
            )

    def allowed(self, tokens: int) -> int:
        """The substitutions allowed in a window of that many tokens."""
        in_proportion = range(self.substitutions * tokens // self.window + 1)
        return max(count for count in in_proportion if self._finds_all(tokens, count))

    def fitting(self, tokens: int) -> list[str]:
        """The masks for a window of that many tokens. One too short for all is read whole."""
        return [mask for mask in self.masks if len(mask) <= tokens] or ["1" * tokens]

    def placed(self, tokens: int) -> list[str]:
        """Each of these at each of its places in the window."""
        return [
            ("0" * start + mask).ljust(tokens, "0")
            for mask in self.fitting(tokens)
            for start in range(tokens - len(mask) + 1)
        ]

    def refined(self, tokens: int) -> list[str]:
        """All masks of the window that ignore as many tokens as may differ."""
        choices = combinations(range(tokens), self.allowed(tokens))
        return [
            "".join("10"[place in ignored] for place in range(tokens))
            for ignored in choices
        ]

    def _finds_all(self, tokens: int, substitutions: int) -> bool:
        masks = self.placed(tokens)
        return all(
            any(all(mask[place] == "0" for place in changed) for mask in masks)
            for changed in combinations(range(tokens), substitutions)
        )


class Matches(NamedTuple):
    """Every link between a document and an item, without listing their pairs."""

    hits: DataFrame  # (doc_id, text_hash, start, end, passages): a window, and all that it matches
    members: DataFrame  # (passage, item_id, item_start): where each passage stands


def find_matches(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> Matches:
    """The windows of ``docs`` that match one of ``benchmark``, which has ``item_id`` and ``text``.

    Tokens are runs of letters and digits in lower case, or single characters in scripts without
    spaces. Every item with a token counts, however short; a null or empty one is no evidence.
    """
    cut = partial(_extract_item_windows, window=seeds.window)
    items = flat_map_texts(benchmark, cut, _WINDOW, ["item_id"])
    items = save(items, lengths="collect_set(size(tokens))")
    lengths = sorted(items.metrics["lengths"]) or [seeds.window]
    windows = _find_candidate_windows(docs, benchmark, seeds, lengths).table
    placed = _seed_hashes_sql(
        {tokens: seeds.placed(tokens) for tokens in lengths}, "seed"
    )
    refined = _seed_hashes_sql(
        {tokens: seeds.refined(tokens) for tokens in lengths}, "passage"
    )

    entries, wordings = (
        save(side.select("tokens").distinct()).table.selectExpr("tokens", placed)
        for side in (items.table, windows)
    )
    counts = aggregate(entries, ["seed"], windows="count(1)")
    crowded = save(counts.where(f"windows > {MOST_WINDOWS}").select("seed"))
    sparse = lookup(entries, crowded, ["seed"], "anti")
    index = save(aggregate(sparse, ["seed"], others="collect_list(tokens)"))
    found = _verify_candidates(lookup(wordings, index, ["seed"]), seeds)
    members = items.table.selectExpr("xxhash64(tokens) AS passage", "item_id", "start")
    if crowded.rows:

        def refine(rows: DataFrame) -> DataFrame:
            chosen = lookup(rows, crowded, ["seed"], "semi").drop("seed").distinct()
            return save(chosen).table.selectExpr(refined, "*")

        patterns = save(
            refine(items.table.selectExpr("*", placed)).drop("tokens")
        ).table
        probes = refine(wordings).selectExpr("passage", "xxhash64(tokens) AS wording")
        known = save(patterns.select("passage").distinct())
        found = found.unionByName(lookup(probes, known, ["passage"], "semi"))
        members = members.union(patterns)

    matched = save(aggregate(found, ["wording"], passages="collect_set(passage)"))
    extents = "start", "start + size(tokens) AS end", "xxhash64(tokens) AS wording"
    hits = lookup(windows.selectExpr(*DOC_KEY, *extents), matched, ["wording"])
    members = members.withColumnRenamed("start", "item_start")
    return Matches(save(hits.drop("wording")).table, members)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """``(doc_id, text_hash, item_id, start, end, item_start)`` of each overlap, counted in tokens.

    This spells out all of :func:`find_matches`, for every item that shares a passage. Matching
    windows that touch in both texts form one overlap.
    """

    def overlaps() -> DataFrame:
        hits, members = find_matches(docs, benchmark, seeds)
        listed = hits.selectExpr("* EXCEPT (passages)", "explode(passages) AS passage")
        windows = grid_join(listed, members, ["passage"]).selectExpr(
            *DOC_KEY, "item_id", "item_start - start AS shift", "start", "end"
        )
        merged = merge_intervals(windows.distinct(), [*DOC_KEY, "item_id", "shift"])
        return merged.selectExpr(
            *DOC_KEY, "item_id", "start", "end", "start + shift AS item_start"
        )

    return save_and_clean_up(docs.sparkSession, overlaps).table


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """``docs`` with ``contaminated``, all ``item_ids`` it overlaps and its ``longest_overlap``.

    That is the most tokens in a row that matching windows cover. Each row is judged by its own
    text, whether its id is null or repeated. A null or empty text is clean, and so is every text if
    the benchmark is empty. An item with a null id is found but not named.
    """

    def findings() -> DataFrame:
        hits, members = find_matches(docs, benchmark, seeds)
        named = save(
            aggregate(members, ["passage"], item_ids="sort_array(collect_set(item_id))")
        )
        passages = hits.selectExpr(*DOC_KEY, "explode(passages) AS passage")
        links = lookup(passages, named, ["passage"])
        covered = merge_intervals(hits.drop("passages").distinct(), DOC_KEY)
        return aggregate(
            links.unionByName(covered, allowMissingColumns=True),
            DOC_KEY,
            item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
            longest_overlap="max(end - start)",
        )

    columns = {
        "contaminated": F.col("longest_overlap").isNotNull(),
        "item_ids": F.coalesce("item_ids", F.array()),
        "longest_overlap": F.coalesce("longest_overlap", F.lit(0)),
    }
    return attach_results(
        docs, save_and_clean_up(docs.sparkSession, findings)
    ).withColumns(columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The rows that :func:`flag_contaminated` finds clean, without the cost of naming any item."""

    def leaks() -> DataFrame:
        hits = find_matches(docs, benchmark, seeds).hits
        return hits.selectExpr(*DOC_KEY, "true AS leaks").distinct()

    rows = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    clean = attach_results(rows, save_and_clean_up(docs.sparkSession, leaks)).where(
        "leaks IS NULL"
    )
    return clean.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _find_candidate_windows(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, lengths: Sequence[int]
) -> Saved:
    """``(*DOC_KEY, start, tokens)`` of each window with a seed that the benchmark may have."""
    hashed = partial(_extract_item_seeds, seeds=seeds)
    listed = flat_map_texts_batched(benchmark, hashed, "seed bigint", ["item_id"])
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(save(listed.select("seed")))
    )
    screen = partial(_prefilter_windows, seeds=seeds, lengths=lengths, bloom=bloom)
    candidates = save(
        flat_map_texts_batched(with_doc_key(docs), screen, _WINDOW, DOC_KEY)
    )
    bloom.unpersist()
    return candidates


def _seed_hashes_sql(masks: dict[int, list[str]], name: str) -> str:
    """SQL for a row with the hash of ``tokens`` under each of the masks of their number."""

    def hashed(mask: str) -> str:
        return f"xxhash64('{mask}', {', '.join(f'tokens[{at}]' for at in _mask_positions(mask))})"

    cases = (
        f"WHEN {n} THEN array({', '.join(map(hashed, each))})"
        for n, each in masks.items()
    )
    # Inside a lambda the hashes are interpreted, which spares compiling some hundreds of them.
    listed = f"transform(array(tokens), tokens -> CASE size(tokens) {' '.join(cases)} END)[0]"
    return f"explode({listed}) AS {name}"


def _verify_candidates(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """``(wording, passage)`` for each of the ``others`` that is close enough to the ``tokens``."""
    allowed = ", ".join(
        str(seeds.allowed(tokens)) for tokens in range(1, seeds.window + 1)
    )
    changed = "size(filter(other, (token, place) -> token <> tokens[place]))"
    close = f"filter(others, other -> {changed} <= element_at(array({allowed}), size(tokens)))"
    matching = hits.selectExpr(
        "xxhash64(tokens) AS wording", f"explode({close}) AS other"
    )
    return matching.selectExpr("wording", "xxhash64(other) AS passage")


def _build_bloom_filter(seeds: Saved) -> np.ndarray:
    """A blocked Bloom filter. Past its size limit it only lets more seeds through to the join."""
    words = np.zeros(min(2 << seeds.rows.bit_length(), MOST_FILTER_WORDS), np.int64)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {s}) & 63))" for s in _FILTER_SHIFTS
    )
    filled = aggregate(
        seeds.table, [f"seed & {len(words) - 1} AS word"], bits=f"bit_or({bits})"
    )
    places, values = (column.to_numpy() for column in filled.toArrow().columns)
    words[places] = values
    return words


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The places of the ``hashes`` that pass the filter."""
    words = bloom[hashes & len(bloom) - 1]
    passing = np.ones(len(hashes), np.int64)
    for shift in _FILTER_SHIFTS:
        passing &= words >> (hashes >> shift & 63)
    return np.flatnonzero(passing)


def _mask_positions(mask: str) -> list[int]:
    return [place for place, sign in enumerate(mask) if sign == "1"]


def _tokenize(texts: list[bytes]) -> Words:
    """Beyond ASCII, whatever is no letter, mark or digit is first turned into a space."""
    lowered = [text.lower() for text in texts]
    foreign = [number for number, text in enumerate(texts) if not text.isascii()]
    strings = pa.array(
        [texts[number].decode(errors="replace") for number in foreign], pa.string()
    )
    spaced = pc.replace_substring_regex(strings, r"[^\x00-\x7f\pL\pM\pN]", " ")
    unspaced = "".join(rf"\p{{{script}}}" for script in _UNSPACED)
    spaced = pc.replace_substring_regex(spaced, f"[{unspaced}]", r" \0 ")
    for number, text in zip(
        foreign, pc.utf8_lower(spaced).cast("binary").to_pylist(), strict=True
    ):
        lowered[number] = text
    return Words.of(lowered, ALPHANUMERIC_TABLE)


def _compute_seed_hashes(words: Words, mask: str) -> np.ndarray:
    """The hash under ``mask`` from each token on, even across texts."""
    hashes = np.full(
        max(len(words.hashes) - len(mask) + 1, 0), int(mask, 2) % 2**64, np.uint64
    )
    for place in _mask_positions(mask):
        hashes *= GOLDEN_RATIO_64
        hashes += words.hashes[place : place + len(hashes)]
    return mix(hashes).view(np.int64)


def _hash_with_length(hashes: np.ndarray, length: int) -> np.ndarray:
    return mix(hashes.view(np.uint64) + length).view(np.int64)


def _extract_windows(
    words: Words, firsts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, dict]:
    owners = words.owners(firsts)
    tokens = words.hashes.view(np.int64)[concat_ranges(firsts, lengths)]
    return owners, {
        "start": firsts - words.bounds[owners],
        "tokens": make_list_array(tokens, lengths),
    }


def _extract_item_windows(texts: list[bytes], window: int) -> tuple[np.ndarray, dict]:
    words = _tokenize(texts)
    lengths = np.minimum(words.counts(), window)
    counts = (words.counts() - lengths + 1) * (lengths > 0)
    return _extract_windows(
        words, concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
    )


def _extract_item_seeds(
    texts: list[bytes], seeds: SpacedSeeds
) -> Iterator[tuple[np.ndarray, dict]]:
    """What the filter holds: each seed, and each seed with the length of its item's windows."""
    words = _tokenize(texts)
    lengths = np.minimum(words.counts(), seeds.window)
    for length in np.unique(lengths[lengths > 0]).tolist():
        for mask in seeds.fitting(length):
            owners, places = words.windows(len(mask))
            chosen = lengths[owners] == length
            hashes = _compute_seed_hashes(words, mask)[places[chosen]]
            yield owners[chosen], {"seed": hashes}
            yield owners[chosen], {"seed": _hash_with_length(hashes, length)}


def _prefilter_windows(
    texts: list[bytes], seeds: SpacedSeeds, lengths: Sequence[int], bloom: Broadcast
) -> Iterator[tuple[np.ndarray, dict]]:
    words, passing = _tokenize(texts), {}
    for mask in {mask for length in lengths for mask in seeds.fitting(length)}:
        hashes = _compute_seed_hashes(words, mask)
        places = _probe_bloom_filter(bloom.value, hashes)
        passing[mask] = places, hashes[places]
    for length in lengths:
        around = []
        for mask in seeds.fitting(length):
            places, hashes = passing[mask]
            places = places[
                _probe_bloom_filter(bloom.value, _hash_with_length(hashes, length))
            ]
            around += [places - lead for lead in range(length - len(mask) + 1)]
        firsts = np.unique(np.concatenate(around))
        firsts = firsts[words.owners(firsts) == words.owners(firsts + length - 1)]
        yield _extract_windows(words, firsts, np.full(len(firsts), length))
