"""Naive reference implementations of the corpus operators, written for clarity over speed."""

import math
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

from xxhash import xxh64_intdigest

from tests.llm.corpora import Doc

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sliding_windows(words: list[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def remove_common_lines(
    docs: list[Doc], min_docs: int, min_chars: int = 1
) -> list[tuple]:
    def normalize(line):
        return line.strip(string.whitespace).translate(_ASCII_LOWERCASE_MAP)

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in docs]
    counts = Counter(
        key for _, lines in doc_lines for key in set(map(normalize, lines))
    )
    common = {
        key for key in counts if counts[key] >= min_docs and len(key) >= min_chars
    }
    return [
        (
            doc_id,
            "\n".join(line for line in lines if normalize(line) not in common),
            len(lines),
            [index for index, line in enumerate(lines) if normalize(line) in common],
        )
        for doc_id, lines in doc_lines
    ]


def remove_duplicate_substrings(docs: list[Doc], size: int) -> list[tuple]:
    min_doc_ids = {}
    for doc_id, text in docs:
        for window in (
            sliding_windows(split_words(text), size) if doc_id is not None else []
        ):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    rows = []
    for doc_id, text in docs:
        words, removed = split_words(text), set()
        for start, window in enumerate(sliding_windows(words, size)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed.update(range(start, start + size))
        kept_words = [word for pos, word in enumerate(words) if pos not in removed]
        rows.append((doc_id, kept_words, len(words), len(removed)))
    return rows


def simhash(text: str | None) -> int:
    words = split_words((text or "").translate(_ASCII_LOWERCASE_MAP))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def label_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def cluster_fingerprints(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = (
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    )
    return label_components(fingerprints, edges)


def text_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = sliding_windows(words, 5)
    counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def known_secrets(text: str | None) -> list[tuple]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(assign_pattern, text or "", re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [
            m for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20
        ],
        "hex": [m for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def evident_personal_data(text: str | None) -> list[tuple]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(extract_digits(value)))
        )
        return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    recognizers = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in recognizers.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_matching_windows(text: str | None, item: str | None) -> list[tuple[int, int]]:
    """Return token spans of ``text`` that match 13 tokens of ``item``, or all of a shorter item."""
    token_pattern = r"[一-鿿ぁ-ゖ]|[^\W_一-鿿ぁ-ゖ]+"
    text_tokens, item_tokens = (
        re.findall(token_pattern, (value or "").lower()) for value in (text, item)
    )
    size = min(13, len(item_tokens))
    max_mismatches = 2 if size == 13 else 1 if size >= 10 else 0
    return [
        (start, start + size)
        for start, text_window in enumerate(
            sliding_windows(text_tokens, size) if size else []
        )
        if any(
            sum(a != b for a, b in zip(text_window, item_window, strict=True))
            <= max_mismatches
            for item_window in sliding_windows(item_tokens, size)
        )
    ]


def has_overlap(text: str | None, item: str | None) -> bool:
    return bool(find_matching_windows(text, item))


def measure_contamination(text: str | None, items: dict) -> tuple[bool, list[int], int]:
    matches = {
        item_id: find_matching_windows(text, item) for item_id, item in items.items()
    }
    covered = {
        pos for spans in matches.values() for span in spans for pos in range(*span)
    }
    run_lengths = Counter(pos - rank for rank, pos in enumerate(sorted(covered)))
    return (
        bool(covered),
        sorted(filter(matches.get, matches)),
        max(run_lengths.values(), default=0),
    )


def find_periodic_runs(
    words: list[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return ``(start, period, length)`` for each run, trying every period at every position."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(
            a == b for a, b in zip(words, words[period:], strict=False)
        ):
            count = len(list(group))
            if is_match and count + period >= max(min_words, min_repeats * period):
                run = words[start : start + count + period]
                if all(run[shift:] != run[:-shift] for shift in range(1, period)):
                    runs.append((start, period, len(run)))
            start += count
    return sorted(runs)


def collapsed(words: list[str], runs: list[tuple]) -> list[str]:
    dropped = {
        pos
        for start, period, length in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]


def allocate_capped_shares(total: float, weights: dict, caps: dict) -> dict:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over ``caps``."""
    shares, remaining = {}, dict(weights)
    while remaining:
        scale = (Fraction(total) - sum(shares.values())) / sum(
            map(Fraction, remaining.values())
        )
        capped = {
            key: caps[key]
            for key, weight in remaining.items()
            if scale * weight > caps[key]
        }
        shares |= capped or {key: scale * weight for key, weight in remaining.items()}
        remaining = {
            key: weight for key, weight in remaining.items() if key not in shares
        }
    return {key: float(share) for key, share in shares.items()}


def product_quantize(
    vectors: list[list], parts: int, entries: int, rounds: int
) -> tuple[list, list]:
    """Return each vector's code and squared error, plus the codebooks, using brute-force k-means."""
    width = len(vectors[0]) // parts
    codebooks, assignments = [], []
    for start in range(0, parts * width, width):
        subvectors = [
            [math.floor(256 * x) for x in vector[start : start + width]]
            for vector in vectors
        ]
        codebook = subvectors[:entries]
        for step in range(rounds + 1):
            nearest = [
                min(
                    (squared_distance(subvector, centroid), index)
                    for index, centroid in enumerate(codebook)
                )
                for subvector in subvectors
            ]
            for index in range(len(codebook) * (step < rounds)):
                members = [
                    subvector
                    for subvector, match in zip(subvectors, nearest, strict=True)
                    if match[1] == index
                ]
                codebook[index] = [
                    sum(c) // len(members) for c in zip(*members, strict=True)
                ] or codebook[index]
        codebooks.append(codebook)
        assignments.append(nearest)
    by_vector = zip(*assignments, strict=True)
    return [
        (bytes(i for _, i in matches), sum(d for d, _ in matches))
        for matches in by_vector
    ], codebooks


def squared_distance(left: list, right: list) -> float:
    return sum((a - b) ** 2 for a, b in zip(left, right, strict=True))


def quality_signals(text: str | None) -> dict[str, float]:
    words, chars, symbols, repeated_lines, repeated_words = text_counts(text)
    lines = sum(bool(split_words(line)) for line in (text or "").split("\n"))
    capitals, digits, terminators = (
        len(re.findall(c, text or "")) for c in ("[A-Z]", "[0-9]", "[.!?]")
    )
    ratios = {
        "words": (words, 1),
        "mean_word_length": (chars, words),
        "words_per_line": (words, lines),
        "symbol_share": (symbols, chars),
        "capital_share": (capitals, chars),
        "digit_share": (digits, chars),
        "stops_per_word": (terminators, words),
        "dup_line_share": (repeated_lines, lines),
        "repeat_word_share": (repeated_words, words),
    }
    return {
        name: numerator / max(denominator, 1)
        for name, (numerator, denominator) in ratios.items()
    }
