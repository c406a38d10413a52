"""Detect personal data (PII) in a single scan with no shuffle, using only built-in functions.

A regex finds candidate spans, a validator confirms them, and nearby context words raise or lower
their score. Distinctive formats are always reported. A plain number that only passes a checksum
is reported only when its context supports the match.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronocite.llm.spans import bind, find_spans, total

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35
# Context words that indicate a non-personal identifier, such as an order or version number.
NEGATIVE_CONTEXT_WORDS = (
    "version|build|release|order|invoice|tracking|serial|isbn|sku|example|sample"
)
# Country codes from the IBAN registry, keyed by IBAN length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of personal data. Texts that do not match ``trigger`` are skipped."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context_words: str
    always_report: bool = False
    trigger: str = "[0-9]"

    def spans(self, text: Column, min_score: float) -> Column:
        """Return ``(kind, start, end, score)`` for each valid, reportable match in ``text``."""
        candidates = find_spans(text, self.pattern, CONTEXT_CHARS)
        scored = F.transform(
            F.filter(candidates, lambda m: self.is_valid(m.value)), self._scored
        )
        return (
            scored
            if self.always_report
            else F.filter(scored, lambda s: s.score >= min_score)
        )

    def _scored(self, match: Column) -> Column:
        def context_contains(words: str) -> Column:
            context = F.concat_ws(" ", match.before, match.after)
            return context.rlike(rf"(?iU)\b(?:{words})s?\b").cast("int")

        adjustment = context_contains(self.context_words) - context_contains(
            NEGATIVE_CONTEXT_WORDS
        )
        score = self.score + CONTEXT_WEIGHT * adjustment
        return F.struct(
            F.lit(self.kind).alias("kind"),
            match.start.alias("start"),
            match.end.alias("end"),
            F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 2).alias(
                "score"
            ),
        )


def passes_luhn(value: Column) -> Column:
    """Check whether the digits of ``value`` pass the Luhn checksum."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.reverse(_extract_digits(value))
    terms = F.transform(
        reversed_digits, lambda d, i: F.when(i % 2 == 1, doubled[d]).otherwise(d)
    )
    return total(terms) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Check whether an IBAN passes the mod-97 checksum (ISO 7064)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        shifted = remainder * F.when(char <= "9", 10).otherwise(100)
        return (shifted + F.conv(char, 36, 10).cast("int")) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def passes_routing_sum(value: Column) -> Column:
    """Check the ABA routing checksum: nine digits weighted 3, 7, 1 must sum to a multiple of 10."""
    weights = F.lit([3, 7, 1])
    return (
        total(
            F.transform(_extract_digits(value), lambda digit, i: digit * weights[i % 3])
        )
        % 10
        == 0
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]+", "")).between(
        min_digits, max_digits
    )


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_short_card(value: Column) -> Column:
    return value.rlike("^[34]") & _has_digit_count(value, 13, 15) & passes_luhn(value)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


def _build_iban_pattern() -> str:
    """Build the IBAN regex, using per-country lengths to exclude a trailing code or amount."""
    country_patterns = (
        rf"(?<=(?:{countries})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    fallback_pattern = r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{'|'.join(country_patterns)}|{fallback_pattern})(?!\w)"


# Possessive quantifiers prevent recursion in Java's regex engine, and the leading lookarounds stop
# it retrying inside a run that already failed. Both keep matching linear without changing results.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=lambda value: F.lit(True),
        score=0.85,
        context_words="e-?mail|contact|write|courriel|correo",
        always_report=True,
        trigger="@",
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        is_valid=_has_valid_octets,
        score=0.6,
        context_words="ip|ipv4|host|server|client|address|adresse|dirección",
        always_report=True,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9]){15,}+",
        is_valid=lambda value: _has_digit_count(value, 16, 19) & passes_luhn(value),
        score=0.7,
        context_words="card|credit|debit|visa|mastercard|kreditkarte|carte|tarjeta",
        always_report=True,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=lambda value: _has_digit_count(value, 8, 15),
        score=0.65,
        context_words="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        always_report=True,
    ),
    Recognizer(
        kind="iban",
        pattern=_build_iban_pattern(),
        is_valid=lambda value: (F.length(value) >= 15) & passes_mod_97(value),
        score=0.85,
        context_words="iban|bank|account|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        kind="short_card",
        pattern=r"[0-9](?:[ -]?[0-9]){12,}+",
        is_valid=_is_short_card,
        score=0.4,
        context_words="card|credit|debit|visa|amex|diners|kreditkarte|carte|tarjeta",
    ),
    Recognizer(
        kind="routing_number",
        pattern=r"[0-3](?<![\w-].)[0-9]{8}(?![\w-])",
        is_valid=passes_routing_sum,
        score=0.2,
        context_words="routing|aba|rtn|wire",
    ),
    Recognizer(
        kind="ssn",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_valid=_is_valid_ssn,
        score=0.4,
        context_words="ssn|social security|taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?=[(0-9])(?<![\w+-]|[0-9][ .])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])",
        is_valid=lambda value: value.rlike(r"^(\([2-9]..\)|[2-9]..[^)])"),
        score=0.3,
        context_words="phone|tel|call|mobile|cell|fax",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``personal_data`` column with the ``(kind, start, end, score)`` of each match.

    Offsets are in code points. Spans follow the order of ``recognizers``, then start offset, and
    spans of different kinds may overlap. A match that fails validation is dropped entirely. Null
    or empty text yields no spans. Every row is scanned, regardless of its ID.
    """
    text = F.col("text")
    triggers = sorted({recognizer.trigger for recognizer in recognizers})

    def run_recognizers(trigger_flags: Column) -> Column:
        span_arrays = (
            F.when(
                trigger_flags[triggers.index(recognizer.trigger)],
                recognizer.spans(text, min_score),
            )
            for recognizer in recognizers
        )
        return F.concat(*(spans.otherwise(F.array()) for spans in span_arrays))

    return docs.withColumn(
        "personal_data", bind(F.array(*map(text.rlike, triggers)), run_recognizers)
    )
