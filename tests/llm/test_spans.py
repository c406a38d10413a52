"""Test that span offsets, context and redaction match Python string slicing."""

import random
import re

from pyspark.sql import functions as F

from chronocite.llm.personal_data import find_personal_data
from chronocite.llm.secret_scan import find_secrets
from chronocite.llm.spans import find_spans, redact
from chronocite.plans.rows import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def test_context_includes_adjacent_matches(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("12 aé\n\U0001f600", k=size)) for size in range(120)]
    result = documents(spark, enumerate(texts)).select(
        "text", find_spans(F.col("text"), "1+|2", 6)
    )
    for text, matches in result.collect():
        offsets = [match.span() for match in re.finditer("1+|2", text)]
        assert list(map(tuple, matches)) == [
            (start, end, text[start:end], text[:start][-6:], text[end:][:6])
            for start, end in offsets
        ]


def test_redact_merges_overlapping_spans(spark):
    cases = [
        ("\U0001f600é234567\n", [("b", 5, 7), ("a", 2, 3)], "\U0001f600é[A]34[B]7\n"),
        ("01234567", [("a", 0, 4), ("b", 4, 8)], "[A][B]"),
        ("01234567", [("a", 1, 2), ("b", 1, 6), ("c", 2, 3), ("d", 4, 7)], "0[B]7"),
        ("01234567", [("a", 1, 2), ("a", 1, 2)], "0[A]234567"),
        ("01234567", None, "01234567"),
        (
            "é1" * 20_000,
            [("a", start, start + 1) for start in range(1, 40_000, 2)],
            "é[A]" * 20_000,
        ),
        *((text, [], text) for text in EDGE_CASE_TEXTS),
    ]
    schema = "text string, spans array<struct<kind string, start int, end int>>, expected string"
    rows = (
        create_small_df(spark, cases, schema)
        .select(redact("text", "spans"), "expected")
        .collect()
    )
    assert [redacted for redacted, _ in rows] == [expected for _, expected in rows]


def test_redacts_personal_data_and_secrets_together(spark):
    # The email address and password are synthetic test data.
    docs = documents(spark, [(1, "Ask ann@mail.test, password=hunter22 will do")])
    scanned_df = find_secrets(find_personal_data(docs), cutoffs={})
    redacted = scanned_df.select(redact("text", "personal_data", "secrets")).first()[0]
    assert redacted == "Ask [EMAIL], [ASSIGN] will do"
