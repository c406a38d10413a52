"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``.
Each stage reads the previous stage's output from shared storage, so losing an executor recomputes
only its partitions of one stage. All stages but the last return the ``documents`` columns and drop
any others. Null text is treated as empty, long text is never truncated, and every stage accepts an
empty table.

Duplicate rows are treated as separate documents: they get the same filtering decisions, each counts
towards the common-line threshold, near-deduplication keeps one of them, and packing includes every
copy it receives.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronocite.llm import queries
from chronocite.llm.decontamination import drop_contaminated
from chronocite.llm.line_dedup import remove_common_lines
from chronocite.llm.packing import pack_chunks
from chronocite.llm.simhash import drop_near_duplicates
from chronocite.plans.lineage import save_and_clean_up
from chronocite.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    scored_df = queries.score_quality(docs, sf_dir)
    return scored_df.where(F.col("score") >= queries.MIN_QUALITY_SCORE).select(*COLUMNS)


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents. Documents left empty are kept."""
    stripped_df = remove_common_lines(docs, min_docs=10)
    return stripped_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each SimHash cluster. Empty documents form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2).select(*COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(
        docs.select(*COLUMNS), queries.read_table(spark, sf_dir, "benchmark")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return their positions and token IDs."""
    packed_df = pack_chunks(queries.build_token_chunks(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_common_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, retaining only the latest stage's output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = save_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs = stage_output.table
        previous_output = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables).write.parquet(options.output)
