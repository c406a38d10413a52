"""Locate and mask the matches of regular expressions with built-in functions, within each row."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used, lambdas included."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def find_spans(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """``(start, end, value)`` of each leftmost non-overlapping match.

    Places count code points from 0, the end excluded. With ``context_chars``, ``before`` and
    ``after`` hold that much of the text on either side, other matches included. The places follow
    from the lengths of matches and gaps, so the text is searched twice at most, however many
    matches it has. The pattern must not match an empty string.
    """

    def place(values: Column, gaps: Column) -> Column:
        advances = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            _prefix_scan(advances, F.size(values), add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                *(
                    _extract_context(values, gaps, i, F.lit(context_chars))
                    if context_chars
                    else ()
                ),
            ),
        )

    def place_any(values: Column) -> Column:
        placed = bind(F.split(text, pattern), lambda gaps: place(values, gaps))
        return F.when(F.size(values) > 0, placed).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), place_any)


def redact(text: Column | str, *spans: Column | str) -> Column:
    """``text`` with ``[KIND]`` in place of each ``(kind, start, end)`` of the arrays ``spans``.

    Overlapping spans get one mask, named after the first of them, or the longest of the first. A
    text without spans is unchanged, and null stays null.
    """

    def sortable(span: Column) -> Column:
        start, end, kind = (span[name].alias(name) for name in ("start", "end", "kind"))
        return F.struct(start, (-span.end).alias("longest_first"), end, kind)

    def mask(ordered: Column, chars: Column, reached: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def up_to_end_of(span: Column, i: Column) -> Column:
            done = F.coalesce(F.get(reached, i - 1), F.lit(0))
            label = F.format_string("[%s]", F.upper(span.kind))
            return F.when(
                span.start >= done, F.concat(between(done, span.start), label)
            )

        rest = between(F.element_at(reached, -1), F.size(chars))
        return F.concat_ws("", F.transform(ordered, up_to_end_of), rest)

    def mask_any(ordered: Column) -> Column:
        # A substring is found by walking from the start of the text, a slice of an array at once.
        chars = F.split(text, "")
        reached = _prefix_scan(ordered.end, F.size(ordered), F.greatest)
        masked = bind(
            chars, lambda each: bind(reached, lambda ends: mask(ordered, each, ends))
        )
        return F.coalesce(F.when(F.size(ordered) > 0, masked), text)

    lists = (F.coalesce(F.transform(each, sortable), F.array()) for each in spans)
    return bind(F.sort_array(F.concat(*lists)), mask_any)


def format_spans(spans: Column) -> Column:
    """Spans as the text ``kind:start:end,kind:start:end``."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def total(numbers: Column) -> Column:
    """The sum of an array of whole numbers."""
    return F.aggregate(
        numbers, F.lit(0).cast("bigint"), lambda so_far, number: so_far + number
    )


def _extract_context(
    values: Column, gaps: Column, i: Column, chars: Column
) -> list[Column]:
    """The text around match ``i``. Where a gap is too short, it takes in the next match and gap."""

    def grow_left(so_far: Column, step: Column) -> Column:
        longer = F.concat(F.get(gaps, i - step), F.get(values, i - step), so_far)
        return F.coalesce(
            F.when(F.length(so_far) < chars, F.right(longer, chars)), so_far
        )

    def grow_right(so_far: Column, step: Column) -> Column:
        longer = F.concat(so_far, F.get(values, i + step), F.get(gaps, i + step + 1))
        return F.coalesce(
            F.when(F.length(so_far) < chars, F.left(longer, chars)), so_far
        )

    steps = F.sequence(F.lit(1), F.least(F.size(values), chars))
    return [
        F.aggregate(steps, F.right(gaps[i], chars), grow_left).alias("before"),
        F.aggregate(steps, F.left(gaps[i + 1], chars), grow_right).alias("after"),
    ]


def _prefix_scan(
    numbers: Column, size: Column, combine: Callable[..., Column]
) -> Column:
    """Running sums or maxima, by doubling strides, since appending would copy the array."""
    rounds = F.sequence(F.lit(0), F.floor(F.log2(size)).cast("int"))
    strides = F.transform(rounds, lambda power: F.pow(2, power).cast("int"))

    def take_in_earlier(so_far: Column, stride: Column) -> Column:
        return F.transform(
            so_far,
            lambda own, i: combine(
                own, F.coalesce(F.get(so_far, i - stride), F.lit(0))
            ),
        )

    return F.aggregate(strides, numbers, take_in_earlier)
