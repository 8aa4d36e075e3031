"""Column expressions for arrays of spans, each with a ``start`` and an exclusive ``end``."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.columns import named_struct


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return the cumulative sums (or maxima) of non-negative integers, with a leading zero.

    Appending to an array copies it, so a sequential scan would be quadratic. Doubling the stride
    (a Hillis-Steele scan) takes log n passes.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        shifted = F.slice(
            F.concat(F.array_repeat(F.lit(0), stride), acc), 1, F.size(acc)
        )
        return F.zip_with(
            acc, shifted, lambda current, previous: combine(current, previous)
        )

    def scan(padded: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(padded)))), padded, scan_step
        )

    return let(F.concat(F.array(F.lit(0)), values).cast("array<int>"), scan)


def merge_overlapping_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping or adjacent ones. Other fields come from the first span of each group."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        start_markers = F.transform(
            sorted_spans,
            lambda span, i: F.when((i == 0) | (span["start"] > max_ends[i]), i),
        )
        return let(
            F.array_compact(start_markers),
            lambda group_starts: F.transform(
                group_starts,
                lambda group_start, i: sorted_spans[group_start].withField(
                    "end",
                    max_ends[
                        F.coalesce(F.get(group_starts, i + 1), F.size(sorted_spans))
                    ],
                ),
            ),
        )

    return let(
        F.sort_array(spans),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def format_spans(spans: Column) -> Column:
    """Format spans that have a ``kind`` field as ``kind:start:end,...``, preserving their order."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")
