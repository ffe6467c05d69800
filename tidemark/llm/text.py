"""Column expressions over whole texts, shared by the text operators.

All of them are built-in Spark expressions. Positions are code points, counted
from 0, and ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,end:int,found:string>>"
LABELLED_TYPE = "struct<start:int,place:int,end:int,kind:string>"
BLOCK = 1000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, LOWER)


def match_all(text: Column, pattern: str) -> Column:
    """Every non-overlapping match from left to right, as an array of strings."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def chars_outside(text: Column, pattern: str) -> Column:
    """How many characters are left when every match of ``pattern`` is removed."""
    return F.length(F.regexp_replace(text, F.lit(pattern), F.lit("")))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of a non-empty array, ``combine`` over all values up to it.

    ``combine`` must be associative and ignore a null on its right. Every round
    doubles the number of values taken in, so n values take n * log(n) steps;
    appending to an array instead would copy it for every value.
    """

    def double(totals: Column, i: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), i)
        return F.transform(totals, lambda total, at: combine(total, F.get(totals, at - reach)))

    rounds = F.length(F.bin(F.size(values) - 1))
    return F.aggregate(F.sequence(F.lit(0), rounds - 1), values, double)


def match_spans(text: Column, pattern: str) -> Column:
    """Every non-overlapping match from left to right with its position.

    Spark returns matches without positions, so they are added up from the
    lengths of the pieces between the matches. A text without a match (or a
    null text) gives an empty array after a single scan.
    """

    def place(pieces: Column) -> Column:
        gaps, found = pieces["gaps"], pieces["found"]
        lengths = F.transform(found, lambda match, i: F.length(F.get(gaps, i)) + F.length(match))
        ends = let(lengths, lambda n: running(n, lambda total, before: total + F.coalesce(before, F.lit(0))))

        def span(match: Column, end: Column) -> Column:
            return F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("found"))

        return F.zip_with(found, ends, span)

    pieces = F.struct(F.split(text, pattern, -1).alias("gaps"), match_all(text, pattern).alias("found"))
    return F.when(text.rlike(pattern), let(pieces, place)).otherwise(F.array().cast(SPAN_TYPE))


def in_blocks(text: Column) -> Column:
    """The text in blocks of ``BLOCK`` characters, for ``cut``."""
    return match_all(text, f"(?s).{{1,{BLOCK}}}")


def cut(blocks: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``. Only the blocks that hold it are read, not all that stands before."""
    first, last = (F.floor(at / BLOCK).cast("int") for at in (start, end))
    held = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
    return F.substring(held, start - first * BLOCK + 1, end - start)


def label_spans(spans: Column, kind: str, order: int) -> Column:
    """Spans with their kind and the kind's place in the sorting order."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def join_spans(spans: Column) -> Column:
    """``kind:start:end`` of every labelled span, comma-joined by start and then by kind."""
    return F.array_join(
        F.transform(
            F.array_sort(spans),
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def without_overlaps(spans: Column, taken: Column) -> Column:
    """The labelled spans that share no character with any span in ``taken``, by their ends.

    Walking through the starts of taken spans and the ends of the others in one
    order, a span is free if no span taken so far reaches beyond its start.
    """
    nothing = F.lit(None).cast(LABELLED_TYPE)
    marks = F.concat(
        F.transform(spans, lambda s: F.struct(s["end"].alias("at"), F.lit(0).alias("reach"), s.alias("span"))),
        F.transform(taken, lambda t: F.struct(t["start"].alias("at"), t["end"].alias("reach"), nothing.alias("span"))),
    )

    def free(marks: Column) -> Column:
        reached = let(F.transform(marks, lambda m: m["reach"]), lambda r: running(r, F.greatest))
        judged = F.zip_with(marks, reached, lambda m, r: F.when(r <= m["span"]["start"], m["span"]))
        return F.filter(judged, lambda s: s.isNotNull())

    return F.when((F.size(spans) > 0) & (F.size(taken) > 0), let(F.array_sort(marks), free)).otherwise(spans)


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with every labelled span replaced by ``[KIND]``; overlapping spans become one mask."""

    def masked(s: Column) -> Column:
        spans, reached, blocks = s["spans"], s["reached"], s["blocks"]

        def piece(span: Column, i: Column) -> Column:
            # What stands between the spans before this one and its mask; nothing if it overlaps one of them.
            before = F.coalesce(F.get(reached, i - 1), F.lit(0))
            mask = F.concat(cut(blocks, before, span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start"] >= before, mask).otherwise(F.lit(""))

        rest = cut(blocks, F.element_at(reached, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    def measured(spans: Column) -> Column:
        reached = let(F.transform(spans, lambda s: s["end"]), lambda ends: running(ends, F.greatest))
        return let(F.struct(spans.alias("spans"), reached.alias("reached"), in_blocks(text).alias("blocks")), masked)

    return F.when(F.size(spans) > 0, let(F.array_sort(spans), measured)).otherwise(text)
