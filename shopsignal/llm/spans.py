"""Column expressions that find, sort and replace text spans entirely in the JVM.

A *span* is a struct of ``kind``, ``start``, ``end`` and ``replacement``. Offsets are zero-based code point indices,
and the end is exclusive. Runtime is close to linear in the text length, regardless of the number of spans.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class SpanPattern(NamedTuple):
    """A span kind, defined by a Java regular expression and a predicate that validates each match."""

    kind: str
    regex: str
    valid: Callable[[Column], Column] = F.isnotnull


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once instead of per element inside array functions."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def span(
    kind: Column | str, start: Column, end: Column, replacement: Column | str
) -> Column:
    """Build a span struct."""
    fields = {
        "kind": F.lit(kind),
        "start": start,
        "end": end,
        "replacement": F.lit(replacement),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def find_matches(text: Column, regex: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for the leftmost non-overlapping matches, which must be non-empty."""

    def build_match(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = _prefix_scan(lengths, lambda acc, x: acc + x)
        return F.when(
            F.size(values) > 0, F.zip_with(values, ends, build_match)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(regex), 0), add_offsets)


def find_spans(text: Column, patterns: Sequence[SpanPattern]) -> Column:
    """Return valid matches as spans with a ``[KIND]`` replacement, sorted by start offset and then pattern order."""

    def match_pattern(pattern: SpanPattern) -> Column:
        matches = F.filter(
            find_matches(text, pattern.regex),
            lambda match: pattern.valid(match["value"]),
        )
        mask = f"[{pattern.kind.upper()}]"
        return F.transform(
            matches,
            lambda match: span(pattern.kind, match["start"], match["end"], mask),
        )

    return sort_spans(*map(match_pattern, patterns))


def sort_spans(*span_lists: Column) -> Column:
    """Concatenate span arrays and sort by start offset. Ties keep their input order."""
    return F.array_sort(
        F.concat(*span_lists), lambda left, right: left["start"] - right["start"]
    )


def slice_characters(characters: Column, start: Column, end: Column) -> Column:
    """Extract a substring from a character array. ``substring`` would rescan from the start on every call."""
    return F.array_join(F.slice(characters, start + 1, end - start), "")


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted spans in the text. Overlapping spans are merged and use the first span's replacement."""

    def rewrite(characters: Column, max_ends: Column) -> Column:
        def render_span(current: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            prefix = slice_characters(characters, prev_end, current["start"])
            return F.when(
                current["start"] >= prev_end, F.concat(prefix, current["replacement"])
            )

        suffix = slice_characters(
            characters, F.element_at(max_ends, -1), F.size(characters)
        )
        return F.concat(F.array_join(F.transform(spans, render_span), ""), suffix)

    running_max_ends = _prefix_scan(spans["end"], F.greatest)
    rewritten = let(
        F.split(text, ""),
        lambda chars: let(running_max_ends, lambda max_ends: rewrite(chars, max_ends)),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])),
        ",",
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-empty, non-negative array, doubling the stride on each pass."""

    def apply_pass(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(F.coalesce(F.get(acc, i - stride), F.lit(0)), x)
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial)).cast("int")),
            initial,
            apply_pass,
        )

    return let(values, scan)
