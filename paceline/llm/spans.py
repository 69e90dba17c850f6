"""Regular-expression matches with their places in the text, from built-in functions alone."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    concat_ws,
    element_at,
    flatten,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

_BLOCK_SIZE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` and the lambdas inside it use it."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """The sum of an array of integers."""
    return aggregate(numbers, lit(0), lambda so_far, number: so_far + number)


def _prefix_sums(steps: Column) -> Column:
    """Prefix sums, taken block by block because appending to an array copies it."""

    def add_block(sums: Column, first: Column) -> Column:
        return array_append(
            sums, element_at(sums, -1) + total(F.slice(steps, first, _BLOCK_SIZE))
        )

    def up_to(before: Column, index: Column) -> Column:
        inside = index % _BLOCK_SIZE
        own_block = F.slice(steps, index - inside + 1, inside + 1)
        return get(before, (index / _BLOCK_SIZE).cast("int")) + total(own_block)

    firsts = sequence(lit(1), size(steps), lit(_BLOCK_SIZE))
    before_blocks = aggregate(firsts, array(lit(0)), add_block)
    return let(
        before_blocks, lambda before: transform(steps, lambda _, i: up_to(before, i))
    )


def find_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """The leftmost non-overlapping matches of a pattern that never matches the empty string.

    Each is a struct of `value`, `start` and `end` (in code points, the end exclusive) and
    `context`: up to `context_chars` characters on either side, stopping at neighbouring matches.
    Places follow from the lengths of the gaps between matches, so the text is read twice at most.
    Without a match the result is null.
    """

    def describe(values: Column, gaps: Column) -> Column:
        def one(value: Column, index: Column, ends: Column) -> Column:
            before = right(get(gaps, index), lit(context_chars))
            after = left(get(gaps, index + 1), lit(context_chars))
            return struct(
                value.alias("value"),
                (get(ends, index) - length(value)).alias("start"),
                get(ends, index).alias("end"),
                concat_ws(" ", before, after).alias("context"),
            )

        steps = transform(values, lambda value, i: length(get(gaps, i)) + length(value))
        return let(
            let(steps, _prefix_sums),
            lambda ends: transform(
                values, lambda value, index: one(value, index, ends)
            ),
        )

    def locate(values: Column) -> Column:
        found = let(split(text, pattern), lambda gaps: describe(values, gaps))
        return when(size(values) > 0, found)

    return let(regexp_extract_all(text, lit(pattern), 0), locate)


def concat_non_null_arrays(*arrays: Column) -> Column:
    """Arrays end to end, a null one counting as empty."""
    return flatten(array_compact(array(*arrays)))


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """The spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """`kind:start:end` for each span, joined by commas."""
    each = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(each, ",")
