"""Detect credentials using known patterns and statistical randomness tests.

Each token is assigned the smallest matching encoding and compared with uniform samples from that
alphabet using three tests: chi-squared on character counts, a runs test on character classes, and
serial correlation. The scores are combined into a distance from randomness. This distance grows
with length for words and identifiers but not for keys, so the evidence that a token is a key is
how far its distance falls below the expected distance for text of that length.

Short tokens give weak evidence and are mostly words, so the false discovery rate is controlled
across the corpus separately for each stratum (encoding and length bucket), using that stratum's
own text as the baseline. Only built-in functions are used.
"""

import re
import string
from collections import defaultdict
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronocite.llm.false_discoveries import ScoreBin, find_fdr_threshold
from chronocite.llm.spans import bind, find_spans, total

# Maps each kind to (regex, capture group containing the secret, minimum secret length).
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
# Matches a run of characters from any supported encoding, of any length, excluding plain words.
TOKEN = r"(?<![\w+/-])(?![A-Z]?+[a-z]*+(?![\w+/-]))[\w+/-]++"

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase
# Character classes for each encoding, smallest alphabet first. A token must contain characters from
# both of the first two classes, which excludes plain numbers and single-case words.
ENCODINGS = {
    "hex": (_DIGITS, "abcdef"),
    "upper hex": (_DIGITS, "ABCDEF"),
    "base32": ("234567", _UPPER),
    "base36": (_DIGITS, _LOWER),
    "upper base36": (_DIGITS, _UPPER),
    "base62": (_UPPER, _LOWER, _DIGITS),
    "base64": (_UPPER, _LOWER, _DIGITS, "+/"),
    "base64url": (_UPPER, _LOWER, _DIGITS, "_-"),
}
_CHAR_CLASS_RUN_PATTERN = "[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+"

# An identifier's expected distance from randomness by length, fitted to the 5,754 long class names
# in Apache Spark. This only sets the evidence scale; thresholds are calibrated per corpus.
_NAME_DISTANCE = 1.1
_NAME_DISTANCE_PER_SYMBOL = 0.147
_LONGEST_NAME = 50
# Evidence is a quantized z-score, so that the corpus can be summarized in a small histogram.
_STEPS_PER_UNIT, _MOST_STEPS = 16, 128
_DISTANCE_STEP, _FARTHEST = 0.25, 8


def calibrate_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.01
) -> dict[str, int]:
    """Compute the minimum evidence needed to flag a token in each stratum of ``docs``.

    A stratum is an encoding and a log2 length bucket, so there are at most a few hundred, each with
    a histogram of bounded size. Tokens are deduplicated before counting.
    """
    tokens = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(TOKEN), 0)).alias("token")
    )
    scored_df = tokens.distinct().select(
        F.inline(F.array(score_randomness(F.col("token"))))
    )
    distance_bin = F.floor(F.least("distance", F.lit(_FARTHEST)) / _DISTANCE_STEP)
    histogram = (
        scored_df.where("stratum IS NOT NULL")
        .groupBy("stratum", "evidence", distance_bin)
        .count()
    )
    strata = defaultdict(list)
    for stratum, evidence, distance_bin, count in sorted(histogram.collect()):
        distance = (distance_bin + 0.5) * _DISTANCE_STEP
        strata[stratum].append(ScoreBin(evidence / _STEPS_PER_UNIT, distance, count))
    cutoffs = {
        name: find_fdr_threshold(bins, false_discovery_rate)
        for name, bins in strata.items()
    }
    return {
        name: round(cutoff * _STEPS_PER_UNIT)
        for name, cutoff in cutoffs.items()
        if cutoff
    }


def find_secrets(
    docs: DataFrame, cutoffs: Mapping[str, int] | None = None
) -> DataFrame:
    """Add a ``secrets`` column with the ``(kind, start, end)`` of each match, in code points.

    The kinds are the keys of ``KNOWN_SECRET_PATTERNS`` followed by ``random``. Spans are sorted by
    start offset, then kind, and spans of different kinds may overlap. Null or empty text yields no
    spans. Every row is scanned, regardless of its ID. ``cutoffs`` defaults to the result of
    :func:`calibrate_thresholds` on ``docs``.
    """
    cutoffs = calibrate_thresholds(docs) if cutoffs is None else cutoffs
    cutoff_map = F.create_map(*map(F.lit, chain(*cutoffs.items()))).cast(
        "map<string, int>"
    )
    text = F.col("text")

    def match_pattern(pattern: str, group: int, min_length: int) -> Column:
        return F.filter(
            find_spans(text, pattern),
            lambda match: F.length(F.regexp_extract(match.value, pattern, group))
            >= min_length,
        )

    def meets_cutoff(match: Column) -> Column:
        return bind(
            score_randomness(match.value),
            lambda stats: stats.evidence >= cutoff_map[stats.stratum],
        )

    def to_sort_keys(kind_index: int, matches: Column) -> Column:
        return F.transform(
            matches, lambda match: F.array(match.start, F.lit(kind_index), match.end)
        )

    matches_by_kind = {
        kind: match_pattern(*spec) for kind, spec in KNOWN_SECRET_PATTERNS.items()
    }
    matches_by_kind[RANDOM_KIND] = F.filter(find_spans(text, TOKEN), meets_cutoff)
    sorted_spans = F.sort_array(
        F.concat(*(to_sort_keys(*pair) for pair in enumerate(matches_by_kind.values())))
    )
    kinds = F.lit(list(matches_by_kind))

    def to_struct(span: Column) -> Column:
        return F.struct(
            kinds[span[1]].alias("kind"), span[0].alias("start"), span[2].alias("end")
        )

    return docs.withColumn("secrets", F.transform(sorted_spans, to_struct))


def score_randomness(token: Column) -> Column:
    """Return ``(stratum, uniformity, runs, serial, distance, evidence)`` for a token.

    The three test scores are standard normal for a random token. Returns null if no encoding matches.
    """
    encoding = F.coalesce(
        *(_match_encoding(token, *item) for item in ENCODINGS.items())
    )
    return bind(
        encoding,
        lambda matched: F.when(
            matched.isNotNull(), _run_randomness_tests(token, matched)
        ),
    )


def _match_encoding(token: Column, name: str, char_classes: tuple[str, ...]) -> Column:
    alphabet = "".join(char_classes)
    class_probs = [len(chars) / len(alphabet) for chars in char_classes]
    is_match = token.rlike(
        rf"\A(?=.*[{char_classes[0]}])(?=.*[{char_classes[1]}])[{re.escape(alphabet)}]+\z"
    )
    encoding = F.struct(
        F.lit(name).alias("label"),
        F.lit(alphabet).alias("alphabet"),
        F.lit(sum(p**2 for p in class_probs)).alias("two_alike"),
        F.lit(sum(p**3 for p in class_probs)).alias("three_alike"),
    )
    return F.when(is_match, encoding)


def _run_randomness_tests(token: Column, encoding: Column) -> Column:
    length = F.length(token).cast("double")
    scores = F.struct(
        _uniformity_score(token, length, encoding.alphabet).alias("uniformity"),
        _runs_test_score(token, length, encoding).alias("runs"),
        _serial_correlation_score(token, length, encoding.alphabet).alias("serial"),
    )

    def combine_scores(z: Column) -> Column:
        # The uniformity test is one-tailed: overly even character counts do not indicate text.
        distance = F.sqrt(
            F.greatest(z.uniformity, F.lit(0.0)) ** 2 + z.runs**2 + z.serial**2
        )
        raw_evidence = _expected_text_distance(length) - distance
        evidence = F.floor(raw_evidence * _STEPS_PER_UNIT)
        evidence = F.least(
            F.greatest(evidence, F.lit(-_MOST_STEPS)), F.lit(_MOST_STEPS)
        )
        return F.struct(
            F.concat_ws("/", encoding.label, F.floor(F.log2(length))).alias("stratum"),
            *(z[name].alias(name) for name in ("uniformity", "runs", "serial")),
            distance.alias("distance"),
            evidence.cast("int").alias("evidence"),
        )

    return bind(scores, combine_scores)


def _expected_text_distance(length: Column) -> Column:
    """Estimate the distance for ordinary text; past the fitted range it grows with sqrt(length)."""
    capped_length = F.least(length, F.lit(_LONGEST_NAME))
    return (_NAME_DISTANCE + _NAME_DISTANCE_PER_SYMBOL * capped_length) * F.sqrt(
        length / capped_length
    )


def _uniformity_score(token: Column, length: Column, alphabet: Column) -> Column:
    """Return Pearson's chi-squared as a z-score, using the Wilson-Hilferty cube-root transform."""

    def squared_count(char: Column) -> Column:
        return ((length - F.length(F.replace(token, char))) ** 2).cast("bigint")

    size = F.length(alphabet)
    chi_squared = (
        size * total(F.transform(F.split(alphabet, ""), squared_count)) / length
        - length
    )
    variance = 2 / (9 * (size - 1))
    return (F.cbrt(chi_squared / (size - 1)) - 1 + variance) / F.sqrt(variance)


def _runs_test_score(token: Column, length: Column, encoding: Column) -> Column:
    """Return the z-score of class transitions. Adjacent ones share a character, so they covary."""
    p_pair = encoding.two_alike
    p_triple = encoding.three_alike
    transitions = F.regexp_count(token, F.lit(_CHAR_CLASS_RUN_PATTERN)) - 1
    variance = (length - 1) * p_pair * (1 - p_pair) + 2 * (length - 2) * (
        p_triple - p_pair**2
    )
    return (transitions - (length - 1) * (1 - p_pair)) / F.sqrt(variance)


def _serial_correlation_score(
    token: Column, length: Column, alphabet: Column
) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the characters' alphabet indices."""
    size = F.length(alphabet)
    centered = F.transform(
        F.split(token, ""), lambda c: 2 * F.instr(alphabet, c) - size - 1
    )

    def adjacent_products(values: Column) -> Column:
        return F.transform(
            values, lambda x, i: x * F.coalesce(F.get(values, i + 1), F.lit(0))
        )

    return total(bind(centered, adjacent_products)) / (
        (size**2 - 1) / 3 * F.sqrt(length - 1)
    )
