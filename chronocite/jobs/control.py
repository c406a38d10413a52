"""Generate a randomized null-model dataset that any other job can use as a baseline."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.jobs.loading import read_graph
from chronocite.operators.rewiring import rewire
from chronocite.plans.lineage import releasing_scratch
from chronocite.sources.outputs import OutputFolder
from chronocite.years import ALL_YEARS, DATASET_START_YEAR, Years


@releasing_scratch
def write_control_record(
    spark: SparkSession,
    citations: str,
    dates: str,
    output: str,
    years: Years = ALL_YEARS,
    seed: int = 0,
    *,
    record_start: int = DATASET_START_YEAR,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Write the rewired citations as text to ``<output>/citations``, leaving dates unchanged.

    Returns ``(src, dst, citing_year, cited_year, new_dst)``, also written to ``<output>/deal``.
    """
    folder = OutputFolder(spark, output, overwrite)
    graph = read_graph(
        spark, citations, dates, years.record_from(record_start), folder, strict
    )
    rewired_df = folder.write_table("deal", rewire(graph.references(), seed))
    folder.write_lines(
        "citations", rewired_df.selectExpr("concat(src, '\\t', new_dst) AS line")
    )
    return rewired_df
