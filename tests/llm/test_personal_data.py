"""Tests for PII detection: regex matching, validation, and context scoring of ambiguous matches."""

import random
import re

import regex

from chronocite.llm.personal_data import (
    NEGATIVE_CONTEXT_WORDS,
    RECOGNIZERS,
    find_personal_data,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    with_conflicting_columns,
)

# All addresses and numbers in this module are synthetic or are published test values.
FRAGMENTS = [
    *(
        "ann",
        "a.b",
        "@",
        "@mail.test",
        ".org",
        "1.2",
        "255.",
        "256.",
        "0007.",
        "10.0.0.1",
        "+1 ",
    ),
    *("+44", "(020) ", "555-", "0100", "4111 1111 ", "1111-1111", "4111111111111111"),
    "12345678901",
    *" .-+_%\né٣\U0001f600",
]
EXPECTED_DETECTIONS = {
    "Pay to GB82 WEST 1234 5698 7654 32.": [
        ("iban", "GB82 WEST 1234 5698 7654 32", 0.85)
    ],
    "IBAN DE89370400440532013000": [("iban", "DE89370400440532013000", 1.0)],
    "IBAN DE88370400440532013000": [],
    "BE68 5390 0754 7034 BIC GKCCBEBB": [("iban", "BE68 5390 0754 7034", 0.85)],
    "AT611904300234573201 250 EUR": [("iban", "AT611904300234573201", 0.85)],
    "my card is 3782 822463 10005": [("short_card", "3782 822463 10005", 0.75)],
    "my card is 3782 822463 10006": [],
    "discard 378282246310005": [],
    "routing 123456780": [("routing_number", "123456780", 0.55)],
    "routing 123456789": [],
    "SSN: 123-45-6789": [("ssn", "123-45-6789", 0.75)],
    "SSNs: 123-45-6789, 234-56-7890": [
        ("ssn", "123-45-6789", 0.75),
        ("ssn", "234-56-7890", 0.75),
    ],
    "123-45-6789, 234-56-7890 (SSN)": [
        ("ssn", "123-45-6789", 0.75),
        ("ssn", "234-56-7890", 0.75),
    ],
    "SSN: 666-45-6789": [],
    "sample SSN: 123-45-6789": [],
    f"SSN {'and so on ' * 5} 123-45-6789": [],
    "(202) 555-0143 is my phone": [("local_phone", "(202) 555-0143", 0.65)],
    "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 1.0)],
    "the host 192.0.2.7": [("ip", "192.0.2.7", 0.95)],
    "version 1.2.3.4": [("ip", "1.2.3.4", 0.25)],
}


def scan_texts(spark, texts, recognizers=RECOGNIZERS):
    result = find_personal_data(documents(spark, enumerate(texts)), recognizers)
    rows = sorted(result.select("doc_id", "personal_data").collect())
    return [list(map(tuple, row.personal_data)) for row in rows]


def test_always_report_recognizers_match_reference(spark):
    rng = random.Random(0)
    texts = [
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(1500)),
        *EDGE_CASE_TEXTS[:-1],
    ]
    expected = list(map(plain.evident_personal_data, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    actual = scan_texts(
        spark,
        texts,
        [recognizer for recognizer in RECOGNIZERS if recognizer.always_report],
    )
    assert [[span[:3] for span in spans] for spans in actual] == expected


def test_applies_checksum_validation_and_context_scoring(spark):
    actual = {
        text: [(kind, text[start:end], score) for kind, start, end, score in spans]
        for text, spans in zip(
            EXPECTED_DETECTIONS,
            scan_texts(spark, list(EXPECTED_DETECTIONS)),
            strict=True,
        )
    }
    assert actual == EXPECTED_DETECTIONS


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    size = 400_000
    texts = [
        "7" * size,
        "7 " * size,
        "a" * size + "@",
        "+1" + "(" * size,
        "a@b" + ".c" * size,
    ]
    assert scan_texts(spark, texts) == [
        [],
        [],
        [],
        [],
        [("email", 0, 3 + 2 * size, 0.85)],
    ]


def test_scans_every_row_without_python_udfs(spark):
    docs = documents(spark, [(None, "a@b.test"), (1, "a@b.test"), (1, "a@b.test")])
    result = find_personal_data(with_conflicting_columns(docs))
    assert [len(row.personal_data) for row in result.collect()] == [1, 1, 1]
    assert_input_columns_preserved(result, ["personal_data"])
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def is_valid(kind, value):
    chars = re.sub(r"[^0-9A-Z]", "", value)
    digits = [int(char, 36) for char in chars]
    if kind == "iban":
        return (
            len(value) >= 15
            and int("".join(map(str, digits[4:] + digits[:4]))) % 97 == 1
        )
    if kind == "short_card":
        luhn_terms = (
            sum(divmod(n * (1 + pos % 2), 10)) for pos, n in enumerate(digits[::-1])
        )
        return digits[0] in (3, 4) and len(digits) <= 15 and sum(luhn_terms) % 10 == 0
    if kind == "routing_number":
        return (
            sum(n * weight for n, weight in zip(digits, [3, 7, 1] * 3, strict=True))
            % 10
            == 0
        )
    if kind == "ssn":
        area, group, serial = map(int, value.split("-"))
        return area != 666 and area < 900 and 0 not in (area, group, serial)
    return digits[0] >= 2 and value.count("(") == value.count(")")


def test_context_dependent_recognizers_match_reference(spark):
    fragments = [
        *(
            fragment
            for text in EXPECTED_DETECTIONS
            for fragment in re.split("(?<=[a-z:]) ", text)
        ),
        *"  \n,é",
    ]
    rng = random.Random(1)
    texts = [" ".join(rng.choices(fragments, k=25)) for _ in range(300)]
    recognizers = [
        recognizer for recognizer in RECOGNIZERS if not recognizer.always_report
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for recognizer in recognizers:
            for match in regex.finditer(recognizer.pattern, text, regex.ASCII):
                context = f"{text[: match.start()][-40:]} {text[match.end() :][:40]}"
                has_positive, has_negative = (
                    bool(re.search(rf"(?i)\b({words})s?\b", context))
                    for words in (recognizer.context_words, NEGATIVE_CONTEXT_WORDS)
                )
                score = round(
                    min(recognizer.score + 0.35 * (has_positive - has_negative), 1), 2
                )
                if is_valid(recognizer.kind, match[0]) and score >= 0.5:
                    expected.append((doc_id, recognizer.kind, *match.span(), score))
    result = find_personal_data(documents(spark, enumerate(texts)), recognizers)
    assert {row[1] for row in expected} == {
        recognizer.kind for recognizer in recognizers
    }
    assert sorted(
        result.selectExpr("doc_id", "inline(personal_data)").collect()
    ) == sorted(expected)
