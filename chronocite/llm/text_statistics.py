"""Structural text statistics and the quality signals derived from them."""

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronocite.llm.arrays import GOLDEN_RATIO_64, make_struct_array
from chronocite.llm.documents import map_texts
from chronocite.llm.words import NON_WHITESPACE_TABLE, Words

REPEAT_WORDS = 5
# The byte values included in each count. A UTF-8 code point has exactly one byte outside 0x80-0xBF.
_BYTE_CLASSES = {
    "word_chars": bytes(
        b for b in range(256) if NON_WHITESPACE_TABLE[b] and not 0x80 <= b <= 0xBF
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".!?",
}
_BYTE_CLASS_MEMBERSHIP = np.array(
    [[b in byte_class for byte_class in _BYTE_CLASSES.values()] for b in range(256)]
)
COUNT_COLUMNS = ("n_words", *_BYTE_CLASSES, "n_lines", "n_dup_lines", "n_repeat_words")

# Maps each signal to its (numerator, denominator) count columns.
SIGNALS = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` to ``docs``. All counts are 0 for a null or empty text.

    Words are split on ASCII whitespace and lines on ``\\n``; blank lines are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by a 5-gram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    counts = map_texts(
        lambda texts: make_struct_array(**count(texts, Words.of(texts))), schema
    )
    return docs.withColumns({name: counts[name] for name in COUNT_COLUMNS})


def signal_sql(name: str) -> str:
    """Return the SQL expression for one of the ``SIGNALS``; it yields 0 if the denominator is 0."""
    numerator, denominator = SIGNALS[name]
    return (
        f"{numerator} / greatest({denominator}, 1)"
        if denominator
        else f"double({numerator})"
    )


def signal_columns() -> list[Column]:
    """Return a column for each of the ``SIGNALS``, aliased to its name."""
    return [F.expr(signal_sql(name)).alias(name) for name in SIGNALS]


def compute_signal_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Compute the ``SIGNALS`` with NumPy inside a task, with one row per text."""
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
            for numerator, denominator in SIGNALS.values()
        ]
    )


def count(texts: list[bytes], words: Words) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for a batch of texts inside a task."""
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    n_lines = np.array([len(lines) for lines in lines_per_text])
    return {
        "n_words": words.counts(),
        **dict(
            zip(_BYTE_CLASSES, (histograms @ _BYTE_CLASS_MEMBERSHIP).T, strict=True)
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - [len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    doc_indices, starts = words.windows(REPEAT_WORDS)
    keys = (
        words.grams(REPEAT_WORDS)[starts]
        + doc_indices.view(np.uint64) * GOLDEN_RATIO_64
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(words.hashes), bool)
    for shift in range(REPEAT_WORDS):
        is_covered[repeated_starts + shift] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_covered), words.bounds))
