"""Skew-resistant joins for tables in which one key holds a large share of the rows.

Adaptive query execution splits a skewed join only by input bytes, and only if both sides come
directly from a shuffle. Joins on a hub paper break both assumptions, so its key is salted here.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronocite.plans import limits
from chronocite.plans.lineage import Saved, save
from chronocite.plans.rows import aggregate, repartition_if_underparallelized

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 1/100,000 of the rows
# and is joined without salting.
MAX_HOT_KEYS = 100_000
_SAMPLED_ROWS_PER_PART = 50
_MATCH_REQUIRED_JOIN_TYPES = ("inner", "semi")


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys of a table and the number of salt values for each."""

    parts: Saved
    on: tuple[str, ...]

    @classmethod
    def find(
        cls, rows: DataFrame, on: Sequence[str], rows_per_salt: int | None = None
    ) -> "HotKeys":
        """Find keys with over ``rows_per_salt`` rows. Sampling affects balance, not results."""
        spark = rows.sparkSession
        rows_per_salt = rows_per_salt or limits.hot_key_rows(spark)
        samples_per_salt = min(rows_per_salt, _SAMPLED_ROWS_PER_PART)
        # More salts than tasks do not improve balance, but each salt's rows must fit in one task.
        min_salts = f"ceil(count * {rows_per_salt / samples_per_salt / limits.task_rows(spark)}D)"
        max_salts = f"greatest({4 * limits.shuffle_partitions(spark)}, {min_salts})"
        salt_counts = (
            rows.select(*on)
            .sample(samples_per_salt / rows_per_salt, seed=0)
            .groupBy(*on)
            .count()
            .where(f"count > {samples_per_salt}")
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
            .selectExpr(
                *on,
                f"int(least(ceil(count / {samples_per_salt}), {max_salts})) AS _parts",
            )
        )
        return cls(save(salt_counts), tuple(on))

    def __bool__(self) -> bool:
        return self.parts.rows > 0

    def renamed(self, on: Sequence[str]) -> "HotKeys":
        """Return the same hot keys with the key columns renamed to ``on``."""
        columns = [f"{old} AS {new}" for old, new in zip(self.on, on, strict=True)]
        return HotKeys(self.parts.select(*columns, "_parts"), tuple(on))

    def scatter(
        self, rows: DataFrame, salt_col: str, colocate_duplicates: bool = False
    ) -> DataFrame:
        """Assign each row one of its key's salt values in the new column ``salt_col``.

        The hash includes the input partition id so that duplicate rows are spread out too, unless
        ``colocate_duplicates`` is set. The salt is deterministic and independent of row order, so
        a retried task assigns the same values.
        """
        hash_inputs = ", ".join(f"`{column}`" for column in rows.columns)
        if not colocate_duplicates:
            hash_inputs += ", spark_partition_id()"
        salt_expr = f"if(_parts IS NULL, 0, pmod(hash({hash_inputs}), _parts))"
        return self._with_part(rows, f"{salt_expr} AS {salt_col}")

    def replicate(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt value of its key, stored in the new ``salt_col``."""
        return self._with_part(
            rows, f"explode(sequence(0, coalesce(_parts, 1) - 1)) AS {salt_col}"
        )

    def join(self, rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
        """Join ``rows``, which is skewed on these keys, to an unskewed ``table`` using salting."""
        if not self:
            return rows.join(table, list(self.on), how)
        if how in _MATCH_REQUIRED_JOIN_TYPES:
            rows = _drop_null_keys(rows, self.on)
        salted = self.scatter(rows, "_part")
        replicated = self.replicate(table, "_part")
        return salted.join(replicated, [*self.on, "_part"], how).drop("_part")

    def _with_part(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        joined = rows.join(F.broadcast(self.parts.table), list(self.on), "left")
        return joined.selectExpr(*(f"`{column}`" for column in rows.columns), salt_expr)


def fits_broadcast(table: Saved) -> bool:
    """Return whether the measured size of ``table`` is within the session's broadcast threshold."""
    return table.size_bytes <= limits.broadcast_threshold_bytes(
        table.table.sparkSession
    )


def summarize(source: Saved, by: Sequence[str], **aggregations: str) -> Saved:
    """Compute numeric aggregates of ``source`` as a table for a single :func:`lookup`.

    The result has no more rows than its source. If that bound is already small enough to
    broadcast, the result is not materialized.
    """
    summary = aggregate(source.table, by, **aggregations)
    row_bytes = 8 * (len(summary.columns) + 1)
    upper_bound = replace(source, table=summary, size_bytes=source.rows * row_bytes)
    return upper_bound if fits_broadcast(upper_bound) else save(summary)


def lookup(
    rows: DataFrame, table: Saved, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with one row per key; ``how`` is inner, left, semi or anti.

    The table is broadcast if its measured size allows. Otherwise ``rows`` is sampled first and its
    hot keys are salted, so it should be cheap to read twice.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table.table), list(on), how)
    return HotKeys.find(rows, on).join(rows, table.table, how)


def lookup_ends(
    edges: DataFrame, papers: Saved, by: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join ``papers`` to both edge endpoints. Column ``x`` is added as ``src_x`` and ``dst_x``."""
    value_cols = [
        column for column in papers.table.columns if column not in (*by, "paper_id")
    ]
    if how in _MATCH_REQUIRED_JOIN_TYPES:
        edges = _drop_null_keys(edges, ["src", "dst"])
    hot_keys = None
    if not fits_broadcast(papers):
        endpoints = edges.selectExpr(*by, "explode(array(src, dst)) AS paper_id")
        hot_keys = HotKeys.find(endpoints, ["paper_id", *by])
    for end in ("src", "dst"):
        aliases = [
            f"paper_id AS {end}",
            *(f"{column} AS {end}_{column}" for column in value_cols),
        ]
        lookup_df = papers.table.selectExpr(*by, *aliases)
        if hot_keys is None:
            edges = edges.join(F.broadcast(lookup_df), [end, *by], how)
        else:
            edges = hot_keys.renamed([end, *by]).join(edges, lookup_df, how)
    return edges


def lookup_in_sized_partitions(
    edges: DataFrame,
    papers: Saved,
    columns: Sequence[str] = ("*",),
    distinct: bool = False,
) -> DataFrame:
    """Select ``columns`` from :func:`lookup_ends`, using partitions of about ``taskRows`` rows.

    Id pairs compress so well that partitions sized by shuffle bytes would hold far too many rows.
    With ``distinct``, the second join's tasks deduplicate ``(src, dst)`` without another shuffle;
    ``columns`` must then include both.
    """
    spark = edges.sparkSession
    edges = _drop_null_keys(edges.select("src", "dst"), ["src", "dst"])
    edge_count = 0 if fits_broadcast(papers) else edges.count()
    if edge_count <= limits.task_rows(spark):
        joined = lookup_ends(edges, papers).selectExpr(*columns)
        return joined.distinct() if distinct else joined
    num_tasks = limits.uncapped_task_count(spark, edge_count + papers.rows)
    hot_keys = HotKeys.find(
        edges.selectExpr("explode(array(src, dst)) AS paper_id"), ["paper_id"]
    )
    value_cols = [column for column in papers.table.columns if column != "paper_id"]
    for end in ("src", "dst"):
        aliases = (f"{column} AS {end}_{column}" for column in value_cols)
        lookup_df = papers.table.selectExpr(f"paper_id AS {end}", *aliases)
        on = [end]
        if hot_keys:
            end_hot_keys = hot_keys.renamed(on)
            on = [end, "_part"]
            edges = end_hot_keys.scatter(
                edges.drop("_part"), "_part", distinct and end == "dst"
            )
            lookup_df = end_hot_keys.replicate(lookup_df, "_part")
        edges = edges.repartition(num_tasks, *on).join(
            lookup_df.repartition(num_tasks, *on).hint("merge"), on
        )
    return (edges.distinct() if distinct else edges).drop("_part").selectExpr(*columns)


def save_with_key_counts(table: DataFrame) -> Saved:
    """Save a table along with the total of its ``uses`` column, for :func:`skew_join_by_counts`."""
    return save(table, uses="coalesce(sum(uses), 0)")


def skew_join_by_counts(rows: DataFrame, table: Saved, key: str) -> DataFrame:
    """Join ``rows`` to a table with one row per integer ``key``, salting by exact key counts.

    The table's ``uses`` column holds each key's count in ``rows``, so no sampling is needed and the
    plan is a single shuffle join at any size. The hot key threshold is at least
    1 / ``MAX_HOT_KEYS`` of the total count, so at most that many keys can be hot.
    """
    rows_per_salt = max(
        limits.hot_key_rows(rows.sparkSession), table.metrics["uses"] // MAX_HOT_KEYS
    )
    keys_by_salt_count = defaultdict(list)
    for value, count in (
        table.table.where(f"uses > {rows_per_salt}").select(key, "uses").collect()
    ):
        keys_by_salt_count[2 ** (count // rows_per_salt).bit_length()].append(
            f"{value}L"
        )
    cases = (
        f"WHEN {key} IN ({', '.join(keys)}) THEN {n}"
        for n, keys in keys_by_salt_count.items()
    )
    num_salts = f"CASE {' '.join(cases)} ELSE 1 END" if keys_by_salt_count else "1"
    salted = rows.selectExpr(
        "*", f"pmod(hash(*, spark_partition_id()), {num_salts}) AS _part"
    )
    replicated = table.table.selectExpr(
        "* EXCEPT (uses)", f"explode(sequence(0, {num_salts} - 1)) _part"
    )
    return salted.join(replicated.hint("merge"), [key, "_part"]).drop("_part")


def salt_join_inputs(
    left: DataFrame, right: DataFrame, on: Sequence[str], rows_per_salt: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a many-to-many join and return them with the join keys to use.

    On each side, a hot key gets one salt per about ``rows_per_salt`` rows and is replicated across
    the other side's salts. The salt pairs form a grid in which two rows with equal keys match in
    exactly one cell. Both sides are sampled first, so they should be saved tables.
    """
    all_keys = left.selectExpr(*on, "true AS _left").union(
        right.selectExpr(*on, "false AS _left")
    )
    hot_keys = HotKeys.find(all_keys, [*on, "_left"], rows_per_salt)
    if not hot_keys:
        return left, right, list(on)
    hot_left, hot_right = (
        HotKeys(hot_keys.parts.where(side_filter).select(*on, "_parts"), tuple(on))
        for side_filter in ("_left", "NOT _left")
    )
    left = hot_right.replicate(hot_left.scatter(left, "_row"), "_column")
    right = hot_left.replicate(hot_right.scatter(right, "_column"), "_row")
    return left, right, [*on, "_row", "_column"]


def grid_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two tables in which a key may have many rows on both sides.

    A hot key's matches are spread over many tasks, one per grid cell of :func:`salt_join_inputs`.
    """
    spark = left.sparkSession
    left, right, join_keys = salt_join_inputs(
        left, right, on, math.isqrt(limits.task_rows(spark))
    )
    if join_keys == list(on):
        return repartition_if_underparallelized(left).join(right, join_keys)
    # A fixed partition count stops AQE from coalescing cells with small input but large output.
    repartitioned = left.repartition(limits.shuffle_partitions(spark), *join_keys)
    return repartitioned.join(right, join_keys).drop("_row", "_column")


def triangle_join(rows: DataFrame, key: str, member_col: str) -> DataFrame:
    """Self-join on ``key``, returning each unordered pair of rows once as ``(key, low, high)``.

    ``low`` and ``high`` are structs ordered by ``member_col``. Hot keys are salted, and each salt
    is joined to itself and to every higher salt in separate tasks. This needs half the cells and
    replication of a :func:`grid_join` and discards almost no pairs.
    """
    spark = rows.sparkSession
    packed = rows.selectExpr(key, f"struct(* EXCEPT ({key}))")
    low = packed.toDF(key, "low")
    high = packed.toDF(key, "high")
    is_ordered = f"low.{member_col} < high.{member_col}"
    hot_keys = HotKeys.find(rows, [key], math.isqrt(limits.task_rows(spark)))
    if not hot_keys:
        return repartition_if_underparallelized(low).join(high, key).where(is_ordered)

    def salt_and_replicate(
        df: DataFrame, salt_col: str, replicate_expr: str
    ) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys.parts.table), key, "left").fillna(
            1, "_parts"
        )
        salted = joined.selectExpr(
            "*", f"pmod(hash({df.columns[1]}.{member_col}), _parts) AS {salt_col}"
        )
        return salted.selectExpr("* EXCEPT (_parts)", replicate_expr)

    join_keys = [key, "_row", "_column"]
    low = salt_and_replicate(
        low, "_row", "explode(sequence(_row, _parts - 1)) AS _column"
    )
    high = salt_and_replicate(high, "_column", "explode(sequence(0, _column)) AS _row")
    pairs = low.repartition(limits.shuffle_partitions(spark), *join_keys).join(
        high, join_keys
    )
    return pairs.where(f"_row < _column OR {is_ordered}").selectExpr(
        key,
        f"if({is_ordered}, low, high) AS low",
        f"if({is_ordered}, high, low) AS high",
    )


def _drop_null_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop rows with null join keys up front, since Spark cannot push filters below the salting."""
    return rows.where(" AND ".join(f"{column} IS NOT NULL" for column in on))
