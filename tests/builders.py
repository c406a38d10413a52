"""Build small graphs, tables and files for tests."""

import itertools
import random
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from chronocite import DatedGraph, Years
from chronocite.plans import limits
from chronocite.plans.rows import create_small_df
from chronocite.sources.tables import SCHEMAS

Link = tuple[int, int]

ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Low enough that a few rows hit the code paths for tables too large to broadcast or fit in a task.
LOW_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    ARROW_BATCH_ROWS: 8,
    limits.TASK_ROWS: 16,
    limits.HOT_KEY_ROWS: 5,
}

# Six papers whose distances can be checked by hand.
TOY_CITATIONS = [
    (112, 111),
    (113, 111),
    (333, 222),
    (114, 111),
    (222, 111),
    (114, 112),
    (222, 112),
]
TOY_YEARS = {111: 1992, 112: 1992, 113: 1992, 114: 1992, 222: 1993, 333: 1994}


def make_links_df(spark: SparkSession, edges: Iterable[Link]) -> DataFrame:
    return create_small_df(spark, edges, SCHEMAS["citations"])


def make_dated_graph(
    spark: SparkSession,
    citations: Iterable[Link],
    years: Mapping[int, int] | None = None,
) -> DatedGraph:
    """Build a graph covering the range of ``years``. By default, every paper is dated 1992."""
    citations = list(citations)
    years = years or {
        paper: 1992 for row in citations for paper in row if paper is not None
    }
    dates_df = create_small_df(spark, years.items(), "paper_id bigint, pub_year int")
    year_range = Years(min(years.values()), max(years.values()))
    return DatedGraph(make_links_df(spark, citations), dates_df, year_range)


def make_chain(nodes: Iterable[int]) -> list[Link]:
    return [(min(pair), max(pair)) for pair in itertools.pairwise(nodes)]


def make_clique(nodes: Iterable[int]) -> list[Link]:
    return list(itertools.combinations(nodes, 2))


def make_star(hub: int, leaves: Iterable[int]) -> list[Link]:
    return [(min(hub, leaf), max(hub, leaf)) for leaf in leaves]


def make_random_links(nodes: range, num_samples: int, seed: int = 0) -> list[Link]:
    rng = random.Random(seed)
    return sorted({tuple(sorted(rng.sample(nodes, 2))) for _ in range(num_samples)})


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
    )
    return str(path)


def read_lines(folder: Path) -> list[str]:
    """Read the lines of the text part files that Spark wrote to ``folder``, in order."""
    text = b"".join(
        part.read_bytes() for part in sorted(folder.glob("part-*"))
    ).decode()
    return text.split("\n")[:-1]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the mtime of every file under ``folder``, to verify that nothing was rewritten."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def write_collection(folder: Path, **tables: list[tuple]) -> str:
    """Write every table of a dataset as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    connection = duckdb.connect()
    for name, schema in SCHEMAS.items():
        duckdb_schema = schema.replace("timestamp_ntz", "timestamp").replace(
            "array<string>", "text[]"
        )
        connection.execute(f"CREATE TABLE {name} ({duckdb_schema})")
        for row in tables.get(name, []):
            connection.execute(
                f"INSERT INTO {name} VALUES ({', '.join('?' * len(row))})", row
            )
        connection.execute(f"COPY {name} TO '{folder / name}.parquet'")
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@contextmanager
def failing(
    owner: object,
    name: str,
    when: Callable[..., bool] = lambda *_: True,
    afterwards: bool = False,
) -> Iterator[None]:
    """Inject a failure before (or ``afterwards``) an ``owner.name`` call; expect the block to raise."""
    original = getattr(owner, name)

    def inject_failure(*args):
        if not when(*args):
            return original(*args)
        if afterwards:
            original(*args)
        raise OSError("the cluster went down")

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="went down"
    ):
        yield


@contextmanager
def watching(owner: object, name: str) -> Iterator[list]:
    """Spy on ``owner.name`` and collect its return values within the block."""
    original, return_values = getattr(owner, name), []

    def spy(*args, **kwargs):
        return_values.append(original(*args, **kwargs))
        return return_values[-1]

    with mock.patch.object(owner, name, spy):
        yield return_values


def attach_random_trees(
    edges: Iterable[Link], new_nodes: range, seed: int = 0
) -> list[Link]:
    """Extend ``edges`` by attaching each of the higher-ID ``new_nodes`` to a random earlier node."""
    rng, edges = random.Random(seed), list(edges)
    existing_nodes = sorted({node for edge in edges for node in edge})
    for node in new_nodes:
        edges.append((rng.choice(existing_nodes), node))
        existing_nodes.append(node)
    return edges


def iter_plan_nodes(df: DataFrame) -> Iterator:
    """Execute ``df`` and yield the nodes of its executed physical plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by Parquet scans when ``df`` is executed."""
    scans = (
        node
        for node in iter_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def get_shuffle_columns(df: DataFrame) -> list[list[str]]:
    """Return the column names of each shuffle in the executed plan of ``df``."""
    shuffles = (node for node in iter_plan_nodes(df) if node.nodeName() == "Exchange")
    return [list(node.schema().fieldNames()) for node in shuffles]
