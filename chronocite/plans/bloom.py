"""Pre-filter a large table before a shuffle, using a Bloom filter of the relevant keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronocite.plans.lineage import Saved, save
from chronocite.plans.rows import aggregate

# Caps the broadcast size. At this many words, 16 million keys give a 2% false positive rate.
MOST_WORDS = 2**21
# Offsets of the 6-bit fields in a key's hash that select which bits it sets in a word.
_SHIFTS = range(34, 64, 6)


def bloom_filter_rows(
    rows: DataFrame, columns: Sequence[str], keys: Saved
) -> DataFrame:
    """Return all ``rows`` with one of ``keys`` in any of ``columns``, plus a few false positives.

    ``rows`` is not shuffled. Beyond the filter's size cap, extra keys only add false positives.
    """
    (key_col,) = keys.table.columns
    num_words = min(2 << keys.rows.bit_length(), MOST_WORDS)

    def word_index_sql(column: str) -> str:
        return f"pmod(xxhash64(bigint({column})), {num_words}) AS _word"

    def bitmask_sql(column: str) -> str:
        positions = (
            f"int(shiftright(xxhash64(bigint({column})), {shift}) & 63)"
            for shift in _SHIFTS
        )
        return " | ".join(f"shiftleft(1L, {position})" for position in positions)

    bloom_df = save(
        aggregate(
            keys.table,
            [word_index_sql(key_col)],
            _bits=f"bit_or({bitmask_sql(key_col)})",
        )
    ).table
    flagged_df = rows.selectExpr("*", "false AS _hit")
    for column in columns:
        probed_df = flagged_df.selectExpr("*", word_index_sql(column)).join(
            F.broadcast(bloom_df), "_word", "left"
        )
        flagged_df = probed_df.selectExpr(
            *rows.columns, f"_hit OR ({bitmask_sql(column)}) & ~_bits = 0 AS _hit"
        )
    return flagged_df.where("_hit").drop("_hit")
