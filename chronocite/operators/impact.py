"""Citation impact metrics: citation half-lives and the disruption index."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronocite.kernels import couplings as kernel
from chronocite.operators.snapshots import create_years_df, published_in
from chronocite.plans import limits
from chronocite.plans.joins import (
    HotKeys,
    grid_join,
    lookup,
    lookup_in_sized_partitions,
)
from chronocite.plans.lineage import Saved, save
from chronocite.plans.rows import aggregate, window_clause
from chronocite.years import Years

# Number of most-cited papers tracked in a bitmask, which avoids self-joining their citers.
HUBS = 63
# Number of citation pairs that count as one link row in a task's row budget.
_TIES_PER_ROW = 2


def dated_references(
    citations: DataFrame, paper_dates: DataFrame, years: Years
) -> DataFrame:
    """Return distinct ``(src, dst, src_date, dst_date)``, using the earliest dates in ``years``."""
    dates = aggregate(
        paper_dates.where(published_in(years)), ["paper_id"], date="min(pub_date)"
    )
    columns = "src", "dst", "src_date", "dst_date"
    return lookup_in_sized_partitions(
        citations.where("src <> dst"), save(dates), columns, distinct=True
    )


def half_lives(references: DataFrame, years: Years) -> DataFrame:
    """Return the count and median age of citations received and made for each ``pub_year``.

    Age is the number of days from the cited to the citing paper, clamped to a minimum of 0. The
    median is exact: it is computed from a histogram of ages, whose size per year is bounded by the
    number of days that the dataset spans.
    """
    unpivot_expr = (
        "stack(2, true, year(dst_date), false, year(src_date)) AS (received, pub_year)"
    )
    ages = references.selectExpr(
        "greatest(datediff(src_date, dst_date), 0) AS age", unpivot_expr
    )
    group_keys = ["pub_year", "received"]
    counts = aggregate(ages, [*group_keys, "age"], citations="count(1)")
    past_half_expr = f"2 * sum(citations) {window_clause(group_keys, 'age')} >= sum(citations) {window_clause(group_keys)} AS past_half"
    medians = aggregate(
        counts.selectExpr("*", past_half_expr),
        ["pub_year"],
        citations_received="sum(citations) FILTER (WHERE received)",
        half_life_days="min(age) FILTER (WHERE received AND past_half)",
        references_made="sum(citations) FILTER (WHERE NOT received)",
        reference_half_life_days="min(age) FILTER (WHERE NOT received AND past_half)",
    )
    all_years = create_years_df(references.sparkSession, years, "pub_year")
    series = all_years.join(medians, "pub_year", "left")
    return series.fillna(0, ["citations_received", "references_made"])


def disruption(references: DataFrame) -> DataFrame:
    """Compute the disruption index of each paper with references (Funk and Owen-Smith, 2017).

    Returns ``(paper_id, cites_paper_only, cites_both, cites_references_only, disruption)``. The
    counts are exact. Papers that cite a common hub are counted in aggregate, and only the remaining
    pairs are enumerated.
    """
    saved_references = save(
        references.selectExpr(
            "src", "dst", "src_date", "src_date > dst_date AS is_later"
        )
    )
    references = saved_references.table
    citer_counts = save(aggregate(references, ["dst"], citers="count(1)")).table
    most_cited = citer_counts.orderBy(F.desc("citers"), "dst").limit(HUBS)
    sorted_hub_ids = most_cited.selectExpr(
        "sort_array(collect_list(struct(-citers, dst))).dst AS ids"
    )
    hubs = save(sorted_hub_ids.selectExpr("posexplode(ids) AS (bit, dst)")).table
    with_hub_bits = references.join(F.broadcast(hubs), "dst", "left")
    hub_mask_expr = "coalesce(bit_or(shiftleft(1L, bit)), 0)"
    papers = save(
        aggregate(
            with_hub_bits, ["src AS paper_id"], day="min(src_date)", hubs=hub_mask_expr
        )
    )

    citing = with_hub_bits.selectExpr(
        "src AS paper_id", "dst", "is_later", "bit IS NULL AS is_minor"
    )
    citing = save(lookup(citing, papers, ["paper_id"]))
    non_hub_counts = citer_counts.join(F.broadcast(hubs), "dst", "anti")
    max_pairs = (
        saved_references.rows
        + non_hub_counts.selectExpr("coalesce(sum(pow(citers, 2)) / 2, 0)").first()[0]
    )
    endpoints = references.selectExpr("explode(array(src, dst)) AS paper_id")
    pairs = _direct_citation_pairs(citing.table, papers).union(
        _bibliographic_coupling_pairs(citing.where("is_minor"))
    )
    partial_counts = _count_citation_pairs(
        pairs, max_pairs, HotKeys.find(endpoints, ["paper_id"])
    )
    counts = aggregate(
        partial_counts.union(
            _count_hub_coupling(papers.table).selectExpr(
                "paper_id", "0L", "0L", "sharing"
            )
        ),
        ["paper_id"],
        cites_paper_only="sum(citing - both)",
        cites_both="sum(both)",
        cites_references_only="sum(sharing - both)",
    )
    total_expr = "cites_paper_only + cites_both + cites_references_only"
    all_paper_counts = (
        papers.table.select("paper_id").join(counts, "paper_id", "left").fillna(0)
    )
    disruption_expr = f"try_divide(cites_paper_only - cites_both, {total_expr})"
    return all_paper_counts.selectExpr("*", f"{disruption_expr} AS disruption")


def _direct_citation_pairs(citing: DataFrame, papers: Saved) -> DataFrame:
    """Return ``(paper_id, later, tie)`` for each later paper that directly cites a paper."""
    direct = citing.where("is_later AND dst IS NOT NULL")
    direct = direct.selectExpr("dst AS paper_id", "paper_id AS later", "hubs AS theirs")
    hub_masks = papers.where("hubs <> 0").select("paper_id", "hubs")
    hub_citer_pairs = lookup(
        direct.where("theirs <> 0"), hub_masks, ["paper_id"], "left"
    )
    flags_expr = f"{kernel.CITES} + if(hubs & theirs <> 0, {kernel.BY_HUB}, 0) AS tie"
    other_pairs = direct.where("theirs = 0").selectExpr(
        "paper_id", "later", str(kernel.CITES)
    )
    return hub_citer_pairs.selectExpr("paper_id", "later", flags_expr).union(
        other_pairs
    )


def _bibliographic_coupling_pairs(non_hub_citations: Saved) -> DataFrame:
    """Return ``(paper_id, later, tie)`` for each reference a paper shares with a later paper.

    Pairs that cite a common hub are excluded.
    """
    spark = non_hub_citations.table.sparkSession
    left_cols = ("dst", "paper_id", "day", "hubs")
    right_cols = ("dst", "later", "then", "theirs")
    citations = non_hub_citations.table.select(*left_cols)
    hot_keys = HotKeys.find(citations, ["dst"], math.isqrt(limits.task_rows(spark)))
    hot_ids = F.broadcast(hot_keys.parts.table.select("dst"))
    # Non-skewed keys need no grid join, so both sides of the self-join reuse the same shuffle.
    non_skewed = citations.join(hot_ids, "dst", "anti").dropna()
    non_skewed = non_skewed.repartition(
        limits.uncapped_task_count(spark, non_hub_citations.rows), "dst"
    )
    coupled = non_skewed.join(non_skewed.toDF(*right_cols).hint("merge"), "dst")
    if hot_keys:
        skewed = save(citations.join(hot_ids, "dst", "semi"))
        coupled = coupled.unionByName(
            grid_join(skewed.table, skewed.reread().toDF(*right_cols), ["dst"])
        )
    coupled = coupled.where("then > day AND hubs & theirs = 0")
    return coupled.selectExpr("paper_id", "later", f"{kernel.BY_OTHER} AS tie")


def _count_citation_pairs(pairs: DataFrame, rows: float, hot: HotKeys) -> DataFrame:
    """Return partial sums ``(paper_id, citing, both, sharing)`` from at most ``rows`` pairs.

    Pairs far outnumber references, so they are shuffled as compressed lists. All pairs of a paper
    go to the same bucket (``cell``), unless the paper is a ``hot`` key, in which case it is salted.
    """
    spark = pairs.sparkSession
    num_buckets = limits.uncapped_task_count(spark, math.ceil(rows / _TIES_PER_ROW))
    bucket_expr = f"int(pmod(xxhash64(paper_id, coalesce(pmod(hash(later), _parts), 0)), {num_buckets})) AS cell"
    bucketed = pairs.join(F.broadcast(hot.parts.table), "paper_id", "left")
    bucketed = bucketed.selectExpr(
        bucket_expr, "bigint(paper_id)", "bigint(later)", "tinyint(tie)"
    )
    pack_pairs = partial(kernel.bundle, rows=_TIES_PER_ROW * limits.task_rows(spark))
    messages = bucketed.mapInArrow(pack_pairs, kernel.MESSAGE_SCHEMA).repartition(
        num_buckets, "cell"
    )
    return messages.groupBy("cell").applyInArrow(kernel.count, kernel.COUNTS_SCHEMA)


def _count_hub_coupling(papers: DataFrame) -> DataFrame:
    """Return partial sums ``(paper_id, sharing)`` of the later papers that cite a common hub.

    Each pair is counted once, at the most-cited hub the two papers share. A hub's citers are
    grouped by their bitmask of higher-ranked hubs, and groups are compared by their daily counts.
    """
    hub_bits_expr = (
        f"explode(filter(sequence(0, {HUBS - 1}), bit -> getbit(hubs, bit) = 1)) AS bit"
    )
    higher_ranked_mask = "hubs & (shiftleft(1L, bit) - 1) AS greater"
    hub_citers = papers.where("hubs <> 0").selectExpr("*", hub_bits_expr)
    hub_citers = save(
        hub_citers.selectExpr("paper_id", "day", "bit", higher_ranked_mask)
    ).table
    group_keys = ["bit", "greater"]
    daily_counts = save(aggregate(hub_citers, [*group_keys, "day"], papers="count(1)"))
    groups = save(
        aggregate(daily_counts.table, group_keys, first="min(day)", last="max(day)")
    ).table
    other_counts = daily_counts.reread().withColumnRenamed("greater", "theirs")
    matches = grid_join(groups, other_counts, ["bit"]).where(
        "greater & theirs = 0 AND day > first"
    )
    increments = matches.selectExpr(
        *group_keys, "least(day, last + 1) AS day", "papers"
    )
    query_days = daily_counts.table.selectExpr(*group_keys, "day", "0L")
    timeline = aggregate(
        increments.union(query_days), [*group_keys, "day"], papers="sum(papers)"
    )
    later_count_expr = (
        f"sum(papers) {window_clause(group_keys, 'day DESC')} - papers AS sharing"
    )
    return lookup(
        hub_citers,
        save(timeline.selectExpr("*", later_count_expr)),
        [*group_keys, "day"],
    )
