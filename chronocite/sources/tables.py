"""Schemas and reader for a collection's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "citations": "src bigint, dst bigint",
    "paper_dates": "paper_id bigint, pub_date date",
    "citation_feed": (
        "report_id bigint, src bigint, dst bigint, "
        "reported_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "paper_date_feed": (
        "change_id bigint, paper_id bigint, pub_date date, withdrawn boolean, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "paper_subjects": "paper_id bigint, subject_id bigint",
    "citation_lines": "file_name string, line_no bigint, line string",
    "paper_date_lines": "file_name string, line_no bigint, line string",
    "staged_neighbor_lines": "file_name string, line_no bigint, snapshot_year int, line string",
    "staged_path_lines": "file_name string, line_no bigint, snapshot_year int, line string",
    "pair_estimates": "estimate_id bigint, snapshot_year int, total_pairs bigint",
    "hop_runs": (
        "run_id bigint, collection_id bigint, snapshot_year int, "
        "total_pairs bigint, output_lines array<string>"
    ),
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")
