"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronocite.llm.queries import SCHEMAS
from chronocite.plans.rows import create_small_df

Doc = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "One",
    "two Words",
    "ÉCOLE école\u00a0école \u2003İı ß \U0001f600 日本語\x1f\x00\x85 end\r\n",
    "again " * 300,
    "x" * 50_000,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    *(
        "hash",
        "text_hash",
        "shard",
        "count",
        "label",
        "anchor",
        "anchors",
        "seed",
        "start",
        "end",
    ),
    *(
        "length",
        "value",
        "fingerprint",
        "component_id",
        "buckets",
        "features",
        "_part",
        "_parts",
    ),
    *(
        "score",
        "kept",
        "n_words",
        "n_lines",
        "offset",
        "sequence_id",
        "secrets",
        "personal_data",
    ),
    *(
        "contaminated",
        "item_ids",
        "repeats",
        "dropped_lines",
        "class_size",
        "content",
        "payload",
    ),
    *(
        "runs",
        "period",
        "octave",
        "words",
        "n_dropped",
        "size",
        "origin",
        "doc_key",
        "copy",
        "doc",
    ),
    *(
        "copies",
        "weight",
        "level",
        "row",
        "point",
        "code",
        "error",
        "distances",
        "assignment",
    ),
    "odd name.x",
]
_DIGITS_TO_LETTERS = str.maketrans("0123456789", "aeioustnrl")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<float>": pa.list_(pa.float32()),
}


def generate_text(seed: object, num_words: int, vocabulary: int = 2000) -> str:
    """Generate deterministic pseudo-random text from ``seed``."""
    rng = random.Random(str(seed))
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(f"w{word_id.translate(_DIGITS_TO_LETTERS)}" for word_id in word_ids)


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return create_small_df(spark, docs, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_input_columns_preserved(
    result_df: DataFrame, output_columns: Iterable[str]
) -> None:
    """Assert that each conflicting column appears once, unchanged unless in ``output_columns``."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        output_columns
    ) & set(CONFLICTING_COLUMNS)


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every corpus table as Parquet. Omitted tables are empty; short rows are null-padded."""
    for name, schema_ddl in SCHEMAS.items():
        fields = [column.split() for column in schema_ddl.split(", ")]
        schema = pa.schema({field: _ARROW_TYPES[dtype] for field, dtype in fields})
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{corpus_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
