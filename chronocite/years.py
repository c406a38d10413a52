"""The range of years covered by an analysis."""

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Years:
    """An inclusive range of calendar years."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the first year, {self.first}, lies after the last, {self.last}"
            )

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    def __len__(self) -> int:
        return self.last - self.first + 1

    def through(self, end_year: int) -> "Years":
        """Return a range with the same start that ends in ``end_year``."""
        return Years(self.first, end_year)

    def record_from(self, start_year: int) -> "Years":
        """Return the years needed for this range's snapshots, given the dataset's ``start_year``."""
        if self.first < start_year:
            raise ValueError(
                f"there is no snapshot of {self.first} in a record from {start_year} on"
            )
        return Years(start_year, self.last)

    @classmethod
    def parse(cls, text: str) -> "Years":
        """Parse a range such as ``1992-1997``, or a single year."""
        first, _, last = text.partition("-")
        return cls(int(first), int(last or first))


# Papers dated before this year are excluded from all snapshots.
DATASET_START_YEAR = 1992
# The full dataset, and the early years in which enumerating all connected pairs is still feasible.
ALL_YEARS = Years(DATASET_START_YEAR, 2003)
EARLY_YEARS = Years(DATASET_START_YEAR, 1997)
