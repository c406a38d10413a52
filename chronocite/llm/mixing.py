"""Mix sources by weight, using whole copies plus Pareto sampling for the remainder (Rosén, 1997).

If a source's target is 2.4 times its size, every document is included twice. The remaining 0.4 is
distributed over its documents as inclusion probabilities, proportional to a preference score.
Documents are ranked by the odds of a uniform random number divided by their odds of inclusion, and
a predetermined number of top-ranked documents is selected.

Targets are measured in words but sample sizes in documents, so sampling is stratified by document
size. The rounding error of each stratum, in words, carries over to the next smaller stratum.

Only a few numeric values per document are shuffled. No source or stratum is collected into a single
partition, so neither their number nor their size is limited.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronocite.llm.documents import map_texts
from chronocite.plans.joins import lookup
from chronocite.plans.lineage import Saved, save
from chronocite.plans.rows import aggregate, number_rows

STRATA_PER_DOUBLING = 4
PREFERENCE_RANGE = (1e-6, 1e6)

# Null is a valid source. Wrapping it in a struct makes the join key null-safe.
_SOURCE_KEY_EXPR = "struct(source) AS origin"
_DOC_KEY_EXPR = (
    "struct(doc_id, xxhash64(source, isnull(source), text) AS content) AS doc_key"
)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_words: float | None = None,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each ``(doc_id, text, source)`` row to include in the mix.

    Returns ``(doc_id, doc_key, source, size, source_size, target, expected_copies, copies)``. Sizes
    and targets are word counts, split on ASCII whitespace; see :func:`compute_source_targets`. Copy
    counts within a source differ by at most one. The plan is deterministic for a given input and
    ``seed``.

    ``preference`` sets the relative probability of an extra copy within a source and is uniform by
    default. It is clamped to ``PREFERENCE_RANGE``, with null and NaN mapped to the lower bound. A
    null or empty text has size 0 and gets only the whole copies. Null sources and ids are treated
    as ordinary values. Duplicate rows are counted and returned separately, and rank consecutively.
    """
    lower_bound, upper_bound = map(F.lit, PREFERENCE_RANGE)
    raw_preference = (
        F.lit(1.0)
        if preference is None
        else F.nanvl(preference.cast("double"), lower_bound)
    )
    doc_sizes = save(
        docs.select(
            F.expr(_DOC_KEY_EXPR),
            F.expr(_SOURCE_KEY_EXPR),
            map_texts(_count_words, "bigint").alias("size"),
            F.least(F.greatest(raw_preference, lower_bound), upper_bound).alias(
                "preference"
            ),
            F.monotonically_increasing_id().alias("row"),
        )
    ).table
    source_sizes = aggregate(
        doc_sizes, ["origin.source AS source"], source_size="sum(size)"
    )
    targets = save(
        compute_source_targets(
            source_sizes, weights, total_words, max_copies
        ).selectExpr(
            _SOURCE_KEY_EXPR,
            "source_size",
            "target",
            "coalesce(floor(try_divide(target, source_size)), 0) AS whole_copies",
        )
    )
    sampled = _draw(_with_inclusion_probabilities(doc_sizes, targets), seed)
    return lookup(sampled, targets, ["origin"]).selectExpr(
        "doc_key.doc_id",
        "doc_key",
        "origin.source",
        "size",
        "source_size",
        "target",
        "whole_copies + chance AS expected_copies",
        "whole_copies + int(drawn) AS copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to ``plan``, numbering the copies in ``copy``.

    Rows with the same id, source and text are deduplicated to an arbitrary one, which receives the
    sum of their copies.
    """
    copy_counts = aggregate(plan, ["doc_key"], copies="sum(copies)").where("copies > 0")
    keyed = docs.drop("copy").select(F.expr(_DOC_KEY_EXPR), F.struct("*").alias("doc"))
    selected = keyed.dropDuplicates(["doc_key"]).join(copy_counts, "doc_key")
    return selected.selectExpr("doc.*", "explode(sequence(1L, copies)) AS copy")


def summarize_mix(plan: DataFrame) -> DataFrame:
    """Summarize a plan by source, so that it can be reviewed before any text is copied.

    Returns ``(source, docs, source_size, target, taken, unique_words, most_copies, miss)``.
    ``taken`` counts the words in all copies and ``unique_words`` those in first copies only.
    ``miss`` is the relative error of ``taken``: positive above the target, negative below it, and
    null if the target is zero.
    """
    return aggregate(
        plan,
        ["source"],
        docs="count(1)",
        source_size="max(source_size)",
        target="max(target)",
        taken="sum(copies * size)",
        unique_words="sum(if(copies > 0, size, 0))",
        most_copies="max(copies)",
    ).selectExpr("*", "try_divide(taken, target) - 1 AS miss")


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    total_words: float | None = None,
    max_copies: int = 3,
) -> DataFrame:
    """Allocate ``total_words`` by ``(source, weight)`` and return ``(source, source_size, target)``.

    The total defaults to the sum of all ``sizes``. Each target is capped at ``max_copies`` times
    the source's size, and the excess is redistributed by weight to sources below their cap.
    Multiple weights for a source are summed. A source with no positive, finite weight gets zero.
    """
    if max_copies < 1 or (total_words or 0) < 0:
        raise ValueError(
            "a mix takes at least one copy, and no negative number of words"
        )
    valid_weights = weights.where((F.col("weight") > 0) & (F.col("weight") < math.inf))
    source_weights = aggregate(
        valid_weights, [_SOURCE_KEY_EXPR], weight="double(sum(weight))"
    )
    weighted = sizes.selectExpr(_SOURCE_KEY_EXPR, "source_size").join(
        source_weights, "origin", "left"
    )
    sources = save(
        weighted.selectExpr("*", "0 AS mix"), words="coalesce(sum(source_size), 0)"
    )
    total = float(sources.metrics["words"] if total_words is None else total_words)
    capacity_expr = f"{max_copies}D * source_size AS room"
    buckets = sources.table.selectExpr("*", f"{total}D AS amount", capacity_expr)
    level = _solve_water_filling(buckets.where("weight IS NOT NULL"), "mix")
    return lookup(buckets, level, ["mix"], "left").selectExpr(
        "origin.source",
        "source_size",
        "if(weight IS NULL, 0D, least(level * weight, room)) AS target",
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin in code point order, nulls last."""
    sources = save(
        docs.selectExpr("source IS NULL AS unnamed", "source").distinct()
    ).table
    numbered = number_rows(sources, [], ["unnamed", "source"], "place")
    weight = F.lit([float(value) for value in cycle])[
        ((F.col("place") - 1) % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def type_token_ratio() -> Column:
    """Return the fraction of distinct words in ``text``, a preference that penalizes repetition."""

    def compute_ratios(texts: list[bytes]) -> pa.Array:
        word_lists = map(bytes.split, texts)
        return pa.array(
            [len(set(words)) / max(len(words), 1) for words in word_lists], pa.float64()
        )

    return map_texts(compute_ratios, "double")


def _count_words(texts: list[bytes]) -> pa.Array:
    return pa.array([len(text.split()) for text in texts], pa.int64())


def _solve_water_filling(buckets: DataFrame, by: str) -> Saved:
    """Return ``(by, level)`` such that ``least(level * weight, room)`` sums to each group's ``amount``.

    Each iteration caps the saturated buckets and recomputes the level from the rest, until no more
    become saturated. The level is infinite if all of a group's buckets are saturated.
    """
    is_saturated = "level * weight >= room"
    remaining = f"max(amount) - sum(if({is_saturated}, room, 0))"
    next_level = f"coalesce(try_divide({remaining}, sum(if({is_saturated}, 0, weight))), double('inf'))"
    agg_exprs = {
        "level": f"greatest(max(level), {next_level})",
        "filled": f"count_if({is_saturated})",
    }
    levels = None
    with_level = buckets.selectExpr("*", "0D AS level")
    while True:
        prev_levels = levels
        levels = save(aggregate(with_level, [by], **agg_exprs), filled="sum(filled)")
        levels = levels.select(by, "level")
        if prev_levels:
            prev_levels.discard()
            if prev_levels.metrics == levels.metrics:
                return levels
        with_level = lookup(buckets, levels, [by])


def _with_inclusion_probabilities(doc_sizes: DataFrame, targets: Saved) -> DataFrame:
    """Add each document's ``chance`` of an extra copy, so expected words match the remaining target."""
    preference_groups = aggregate(
        doc_sizes.where("size > 0"), ["origin", "preference"], room="double(sum(size))"
    )
    buckets = lookup(save(preference_groups).table, targets, ["origin"]).selectExpr(
        "origin",
        "room",
        "preference * room AS weight",
        "target - whole_copies * source_size AS amount",
    )
    levels = _solve_water_filling(save(buckets).table, "origin")
    probability_expr = "if(size > 0, least(level * preference, 1), 0D) AS chance"
    return lookup(doc_sizes, levels, ["origin"], "left").selectExpr(
        *doc_sizes.columns, probability_expr
    )


def _draw(docs: DataFrame, seed: int) -> DataFrame:
    """Flag the sampled documents as ``drawn``. Those with a probability of 0 or 1 skip ranking."""
    is_candidate = "chance > 0 AND chance < 1"
    uniform = f"(shiftrightunsigned(xxhash64({seed}L, doc_key), 12) + 0.5D) / {2**52}"
    candidates = docs.where(is_candidate).selectExpr(
        "*",
        f"floor({STRATA_PER_DOUBLING} * log2(size)) AS stratum",
        f"{_odds_sql(uniform)} / {_odds_sql('chance')} AS pareto",
    )
    stratum_keys = ["origin", "stratum"]
    ranked = save(
        number_rows(candidates, stratum_keys, ["pareto", "doc_key", "row"], "place")
    ).table
    with_sample_size = lookup(ranked, save(_compute_sample_sizes(ranked)), stratum_keys)
    deterministic = docs.where(f"NOT ({is_candidate})").selectExpr(
        "*", "chance = 1 AS drawn"
    )
    return deterministic.union(
        with_sample_size.selectExpr(*docs.columns, "place <= sample_size")
    )


def _compute_sample_sizes(candidates: DataFrame) -> DataFrame:
    """Return ``(origin, stratum, sample_size)``. A source has at most a few hundred strata."""
    # Decimal sums are order-independent, which keeps rounding deterministic across reruns.
    probability = "cast(greatest(chance, 1e-9) AS decimal(10, 9))"
    strata = aggregate(
        candidates,
        ["origin", "stratum"],
        docs="count(1)",
        words=f"double(sum({probability} * size))",
        mean_size=f"double(sum({probability} * size)) / double(sum({probability}))",
    )
    strata_desc = (
        "sort_array(collect_list(struct(stratum, docs, words, mean_size)), false)"
    )
    word_budget = "(done.owed + each.words)"
    sample_size = (
        f"bigint(greatest(0, least(each.docs, round({word_budget} / each.mean_size))))"
    )
    sample_sizes = f"""aggregate(
        strata,
        struct(0D AS owed, cast(array() AS array<bigint>) AS sizes),
        (done, each) -> struct(
            {word_budget} - {sample_size} * each.mean_size AS owed, array_append(done.sizes, {sample_size}) AS sizes
        )
    ).sizes"""
    return (
        aggregate(strata, ["origin"], strata=strata_desc)
        .selectExpr("origin", "strata.stratum", f"{sample_sizes} AS sample_size")
        .selectExpr("origin", "inline(arrays_zip(stratum, sample_size))")
    )


def _odds_sql(probability: str) -> str:
    return f"(({probability}) / (1 - ({probability})))"
