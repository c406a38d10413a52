"""SQL expression builders for bitsets of BFS source nodes, packed into ``bigint`` columns.

Each source is assigned an index, called its *lane*. Consecutive lanes form a *block*, and each row
stores the bitset for one block. A bitset named ``x`` is stored in columns ``x_0``, ``x_1``, etc.
"""

import math
from dataclasses import dataclass

_WORD_BITS = 64
_MAX_WORDS = 8


@dataclass(frozen=True)
class Bitsets:
    """Column layout for bitsets made up of ``words`` 64-bit words."""

    words: int = 1

    @classmethod
    def for_sources(cls, num_sources: float) -> "Bitsets":
        """Size a layout for batches of about ``num_sources``. Wider bitsets need fewer rows."""
        return cls(max(1, min(_MAX_WORDS, math.ceil(num_sources / _WORD_BITS))))

    @property
    def block_lanes(self) -> int:
        """Number of lanes per block."""
        return _WORD_BITS * self.words

    def columns(self, name: str) -> list[str]:
        """Return the column names of bitset ``name``."""
        return [f"{name}_{word_index}" for word_index in range(self.words)]

    def empty(self, name: str) -> dict[str, str]:
        """Return per-column SQL for an empty bitset ``name``."""
        return dict.fromkeys(self.columns(name), "0L")

    def block_of(self, lane: str) -> str:
        """Return SQL for the index of the block containing ``lane``."""
        return f"{lane} DIV {self.block_lanes}"

    def only(self, name: str, lane: str) -> dict[str, str]:
        """Return per-column SQL for a bitset ``name`` with only the bit for ``lane`` set."""
        mask_sql = f"shiftleft(1L, int({lane} % {_WORD_BITS}))"
        return {
            column: f"if({lane} DIV {_WORD_BITS} % {self.words} = {word_index}, {mask_sql}, 0L)"
            for word_index, column in enumerate(self.columns(name))
        }

    def size(self, name: str) -> str:
        """Return SQL that counts the set bits in bitset ``name``."""
        return " + ".join(f"bit_count({column})" for column in self.columns(name))

    def has_any(self, name: str) -> str:
        """Return a SQL predicate that is true if bitset ``name`` is non-empty."""
        return f"({' | '.join(self.columns(name))}) <> 0"

    def has(self, name: str, offset: str) -> str:
        """Return a SQL predicate testing the bit at block-relative ``offset`` in bitset ``name``."""
        word_sql = (
            f"array({', '.join(self.columns(name))})[int({offset} DIV {_WORD_BITS})]"
        )
        return f"getbit({word_sql}, {offset} % {_WORD_BITS}) = 1"
