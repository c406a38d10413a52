"""Test exact matching of known secret formats and the randomness tests that separate keys from words."""

import math
import random
import statistics
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from chronocite.llm.false_discoveries import (
    ScoreBin,
    fit_null_distribution,
    find_fdr_threshold,
)
from chronocite.llm.secret_scan import (
    ENCODINGS,
    calibrate_thresholds,
    find_secrets,
    score_randomness,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    with_conflicting_columns,
)

# All credentials in this module are synthetic test data.
FRAGMENTS = [
    *("password", "PassWD", "secret", "ſecret", "TOKEN", "api_key", "ApiKey"),
    *("token=", "secret: '"),
    *(
        "AKIA",
        "AKIAQWERTY12",
        "ZXCVBN34",
        "0123abcd",
        "deadbeefcafe4567",
        "abc",
        "x/y+z",
    ),
    *" =:\"'\n\té\U0001f600",
]
NAME_PARTS = [
    *(
        "Get",
        "Set",
        "User",
        "Account",
        "Manager",
        "Factory",
        "Request",
        "Handler",
        "Default",
    ),
    *(
        "Connection",
        "Pool",
        "Abstract",
        "Service",
        "Provider",
        "Item",
        "List",
        "Window",
        "Event",
    ),
]


def make_random_keys(encoding, length, count):
    rng = random.Random(f"{encoding} {length}")
    return [
        "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))
        for _ in range(count)
    ]


def make_long_identifiers(count):
    rng = random.Random(0)
    return ["".join(rng.sample(NAME_PARTS, rng.randint(5, 7))) for _ in range(count)]


def scan_texts(spark, texts, **options):
    result = find_secrets(documents(spark, enumerate(texts)), **options).orderBy(
        "doc_id"
    )
    return [list(map(tuple, row.secrets)) for row in result.select("secrets").collect()]


def test_known_formats_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = [
        *("".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)),
        *EDGE_CASE_TEXTS,
    ]
    expected = list(map(plain.known_secrets, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert scan_texts(spark, texts, cutoffs={}) == expected


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62"])
def test_random_key_scores_are_standard_normal(spark, encoding):
    keys_df = documents(spark, enumerate(make_random_keys(encoding, 64, 600)))
    results = [
        row[0] for row in keys_df.select(score_randomness(F.col("text"))).collect()
    ]
    assert {result.stratum for result in results} == {f"{encoding}/6"}
    for name in ("uniformity", "runs", "serial"):
        scores = [result[name] for result in results]
        assert (
            abs(statistics.mean(scores)) < 0.15
            and 0.85 < statistics.stdev(scores) < 1.15
        )


@pytest.mark.parametrize("encoding", ["hex", "base64url"])
def test_randomness_scores_match_reference_formulas(spark, encoding):
    char_classes, (token,) = ENCODINGS[encoding], make_random_keys(encoding, 150, 1)
    alphabet = "".join(char_classes)
    length = len(token)
    size, counts = len(alphabet), Counter(token)
    chi_squared = sum(
        (counts[char] - length / size) ** 2 / (length / size) for char in alphabet
    )
    cbrt_variance = 2 / (9 * (size - 1))
    p_pair, p_triple = (
        sum((len(chars) / size) ** power for chars in char_classes) for power in (2, 3)
    )
    transitions = sum(
        not any(a in chars and b in chars for chars in char_classes)
        for a, b in pairwise(token)
    )
    runs_variance = (length - 1) * p_pair * (1 - p_pair) + 2 * (length - 2) * (
        p_triple - p_pair**2
    )
    index_dist = statistics.NormalDist((size - 1) / 2, statistics.pstdev(range(size)))
    z_scores = [index_dist.zscore(alphabet.index(char)) for char in token]
    expected = (
        (math.cbrt(chi_squared / (size - 1)) - 1 + cbrt_variance)
        / math.sqrt(cbrt_variance),
        (transitions - (length - 1) * (1 - p_pair)) / math.sqrt(runs_variance),
        sum(a * b for a, b in pairwise(z_scores)) / math.sqrt(length - 1),
    )
    actual = (
        documents(spark, [(0, token)])
        .select(score_randomness(F.col("text")))
        .first()[0]
    )
    assert (actual.uniformity, actual.runs, actual.serial) == pytest.approx(expected)


@pytest.mark.parametrize("center", [-2, 1])
def test_fdr_threshold_adapts_to_stratum_null_distribution(center):
    null_scores = statistics.NormalDist(center, 1.2).samples(20_000, seed=0)
    key_scores = [
        7 - math.hypot(*statistics.NormalDist().samples(2 + n % 2, seed=n))
        for n in range(300)
    ]
    counts = Counter(round(8 * score) / 8 for score in null_scores + key_scores)
    bins = [ScoreBin(score, 7 - score, count) for score, count in counts.items()]
    null_count, null_dist = fit_null_distribution(bins)
    assert (null_count, null_dist.mean, null_dist.stdev) == pytest.approx(
        (20_000, center, 1.2), rel=0.03
    )
    valid_cutoffs = (
        cutoff
        for cutoff in counts
        if null_count * (1 - null_dist.cdf(cutoff))
        <= 0.05 * sum(counts[s] for s in counts if s >= cutoff)
    )
    threshold = find_fdr_threshold(bins, 0.05)
    assert (
        threshold == min(valid_cutoffs)
        and sum(score >= threshold for score in null_scores) < 0.07 * 300
    )


def test_detects_keys_of_varying_length(spark):
    keys = [
        key
        for length in (12, 16, 20)
        for key in make_random_keys("base62", length, 200)
    ]
    flagged = [
        bool(spans)
        for spans in scan_texts(spark, [*keys, "A short Sentence of plain words"])
    ]
    # Twelve characters give weak evidence, so only the highest-scoring keys stand out from identifiers.
    assert (
        sum(flagged[:200]) > 200 / 3
        and min(sum(flagged[200:400]), sum(flagged[400:600])) > 180
    )
    assert not flagged[-1]


def test_detects_keys_among_identifiers_and_patterns(spark):
    keys = [
        key
        for encoding in ENCODINGS
        for length in (28, 40)
        for key in make_random_keys(encoding, length, 15)
    ]
    patterns = [
        "0123456789abcdef" * 2,
        "a1" * 20,
        "0" * 39 + "a",
        "ABCDEFGHIJKLMnopqrstuvwxyz",
    ]
    texts = [*keys, *patterns, *make_long_identifiers(1000)]
    results = scan_texts(spark, [f"é {text}." for text in texts])
    flagged = [
        ("random", 2, 2 + len(t)) in spans
        for t, spans in zip(texts, results, strict=True)
    ]
    assert statistics.mean(flagged[: len(keys)]) > 0.95
    assert not any(flagged[len(keys) : len(keys) + len(patterns)])
    assert sum(flagged[len(keys) :]) <= 0.02 * sum(flagged)


@pytest.mark.parametrize(("length", "still_found"), [(20, False), (28, True)])
def test_threshold_increases_when_identifiers_dominate_stratum(
    spark, length, still_found
):
    keys = make_random_keys("base62", length, 60)
    baseline_cutoffs = calibrate_thresholds(documents(spark, enumerate(keys)))
    mixed_cutoffs = calibrate_thresholds(
        documents(spark, enumerate([*keys, *make_long_identifiers(3000)]))
    )
    assert mixed_cutoffs.get("base62/4", math.inf) > baseline_cutoffs["base62/4"]
    assert (
        "base62/4" in mixed_cutoffs
    ) == still_found and "base62/5" not in mixed_cutoffs


def test_handles_many_matches_and_very_long_token(spark):
    many_spans, long_token_spans = scan_texts(
        spark, ["token=abcdef " * 30_000, *make_random_keys("base64", 200_000, 1)]
    )
    assert many_spans == [("assign", 13 * i, 13 * i + 12) for i in range(30_000)]
    assert ("random", 0, 200_000) in long_token_spans


def test_scans_every_row_without_python_udfs(spark):
    docs = documents(
        spark, [(None, "token=abcdef"), (1, "token=abcdef"), (1, "token=abcdef")]
    )
    result = find_secrets(with_conflicting_columns(docs))
    assert [len(row.secrets) for row in result.collect()] == [1, 1, 1]
    assert_input_columns_preserved(result, ["secrets"])
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
