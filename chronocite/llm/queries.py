"""Run each corpus operator with production settings on a directory of Parquet tables.

The queries return digests and counts instead of the text and token IDs that the operators produce.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronocite.llm import (
    mixing,
    packing,
    personal_data,
    secret_scan,
    vector_codes,
    warc,
)
from chronocite.llm.decontamination import flag_contaminated
from chronocite.llm.line_dedup import remove_common_lines
from chronocite.llm.periodic_runs import collapse_runs
from chronocite.llm.quality_classifier import fit_classifier
from chronocite.llm.quality_rules import apply_rules, learn_rules
from chronocite.llm.simhash import cluster_near_duplicates
from chronocite.llm.spans import format_spans
from chronocite.llm.substring_dedup import remove_repeats
from chronocite.llm.training import is_held_out
from chronocite.plans.joins import lookup
from chronocite.plans.lineage import save, scratch_folder
from chronocite.plans.rows import aggregate

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).selectExpr(
        "page_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "record_id",
        "refers_to_record",
    )
    return warc.resolve_revisits(records, ["payload_bytes"]).drop(
        "record_id", "refers_to_record"
    )


def common_lines_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing lines that appear in ten or more documents."""
    return remove_common_lines(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped_lines)) AS n_dropped",
        "sha2(text, 256) AS kept_sha256",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 1,024-token training sequences."""
    return packing.pack_chunks(
        build_token_chunks(read_table(spark, sf_dir, "documents")).drop("ids")
    )


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in an earlier document."""
    deduped_df = remove_repeats(
        read_table(spark, sf_dir, "documents"), single_spaced=True
    )
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report known credential patterns and random-looking strings in each document."""
    secrets_df = secret_scan.find_secrets(read_table(spark, sf_dir, "documents"))
    return secrets_df.select(
        "doc_id",
        *_span_report_columns("secrets", list(secret_scan.KNOWN_SECRET_PATTERNS)),
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate connected component."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the addresses and phone, card and account numbers in each document, with scores."""
    pii_df = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))
    kinds = [
        recognizer.kind
        for recognizer in personal_data.RECOGNIZERS
        if recognizer.always_report
    ]
    scores = F.array_join(F.col("personal_data.score").cast("array<string>"), ",")
    return pii_df.select(
        "doc_id", *_span_report_columns("personal_data", kinds), scores.alias("scores")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    return score_quality(read_table(spark, sf_dir, "documents"), sf_dir).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "longest_overlap",
        "array_join(item_ids, ',') AS items",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and the result of the fixed and learned quality rules."""
    docs = read_table(spark, sf_dir, "documents")
    evaluated_df = apply_rules(
        docs, learn_rules(docs, _read_training_labels(spark, sf_dir))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix, with up to three copies each."""
    docs = read_table(spark, sf_dir, "documents")
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(
        docs, weights, max_copies=3, preference=mixing.type_token_ratio()
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken"
    )


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code, its quantization error and its label's total error."""
    encoded_df, codebooks = vector_codes.compress(
        read_table(spark, sf_dir, "embeddings")
    )
    encoded_df = save(encoded_df.withColumn("label", F.struct("label"))).table
    label_errors = save(aggregate(encoded_df, ["label"], label_error="try_sum(error)"))
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return lookup(encoded_df, label_errors, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and run and collapsed-text digests."""
    ranked_runs_sql = "transform(runs, run -> struct(-run.length AS rank, run))"
    run_lines_sql = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, chr(10)))"
    collapsed_df = collapse_runs(docs.select("doc_id", "text"))
    return collapsed_df.selectExpr(
        "*", f"array_min({ranked_runs_sql}).run AS longest"
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.start",
        "longest.length",
        "longest.period",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256",
    )


def score_quality(docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a ``score`` column from a classifier trained on the labels in ``sf_dir``.

    Text size is the only metadata feature, so that language and source do not directly affect scores.
    """
    sized_df = docs.withColumn(
        "text_bytes", F.coalesce(F.octet_length("text"), F.lit(0))
    )
    model = fit_classifier(
        sized_df, _read_training_labels(docs.sparkSession, sf_dir), ["text_bytes"]
    )
    return model.score(sized_df)


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split ``docs`` into checksummed chunks. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.chunk_documents(docs, path).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )


def _read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return labels.selectExpr("doc_id", "quality AS label")


def _span_report_columns(spans_col: str, base_kinds: list[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    return [
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    ]
