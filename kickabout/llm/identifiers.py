"""Detect and mask direct identifiers (PII) in text using only native Spark expressions."""

from collections.abc import Callable, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    concat,
    element_at,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from kickabout.llm.corpus import accumulate, indices, let

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CHUNK_SIZE = 1024


class EntityType(NamedTuple):
    """A PII entity type. Only texts matching the ``hint`` regex are searched for ``pattern``."""

    name: str
    pattern: str
    hint: str = ""
    is_valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower


def digits_of(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def is_card_number(value: Column) -> Column:
    """Check whether a value has 12 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = split(reverse(digits_of(value)), "")
    checksum = aggregate(
        transform(reversed_digits, weight_digit), lit(0), lambda a, b: a + b
    )
    return length(digits_of(value)).between(12, 19) & (checksum % 10 == 0)


def is_ip_address(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def is_phone_number(value: Column) -> Column:
    return length(digits_of(value)).between(9, 15)


# Possessive quantifiers and lookbehinds do not change what these patterns match. They keep matching
# linear-time and prevent stack overflows on very long runs of letters or digits.
IDENTIFIERS = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityType("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", is_ip_address),
    EntityType("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", is_card_number, digits_of),
    EntityType(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+", is_phone_number, digits_of
    ),
)


def span(
    start: Column, end: Column, rank: int, kind: str, replacement: Column
) -> Column:
    """Build a span of code points, end exclusive. Spans sort by start, then by ``rank``."""
    return struct(
        start.alias("start"),
        lit(rank).alias("rank"),
        end.alias("end"),
        lit(kind).alias("kind"),
        replacement.alias("replacement"),
    )


def find_mentions(text: Column, kinds: Sequence[EntityType] = IDENTIFIERS) -> Column:
    """Return (span, entity) structs for each entity type's leftmost matches that pass validation.

    ``entity`` is a hash of the canonical value.
    """
    return concat(
        *(_find_mentions_of_type(text, kind, rank) for rank, kind in enumerate(kinds))
    )


def running_max_end(spans: Column) -> Column:
    """Return the maximum end offset seen before each sorted span, then the overall maximum."""
    return array_prepend(accumulate(spans["end"], greatest), 0)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace sorted spans in ``text``; overlapping spans merge and use the first replacement."""

    def rewrite(chunks: Column, max_ends: Column) -> Column:
        def render_segment(current: Column, i: Column) -> Column:
            prefix = _chunked_substring(chunks, max_ends[i], current["start"])
            return when(
                current["start"] >= max_ends[i], concat(prefix, current["replacement"])
            )

        suffix = _chunked_substring(chunks, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    text_chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
    rewritten = let(
        text_chunks,
        lambda chunks: let(running_max_end(spans), lambda ends: rewrite(chunks, ends)),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)


def _chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Slice chunked text; plain ``substring`` would rescan from the start on every call."""
    first, last = (
        floor(position / _CHUNK_SIZE).cast("int") for position in (start, end)
    )
    joined_chunks = array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return substring(joined_chunks, start % _CHUNK_SIZE + 1, end - start)


def _find_mentions_of_type(text: Column, kind: EntityType, rank: int) -> Column:
    def locate(matches: Column, gaps: Column) -> Column:
        def build_mention(i: Column, end: Column) -> Column:
            placeholder = lit(f"[{kind.name.upper()}]")
            return struct(
                span(end - length(matches[i]), end, rank, kind.name, placeholder).alias(
                    "span"
                ),
                xxhash64(lit(kind.name), kind.canonical(matches[i])).alias("entity"),
            )

        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        valid_idx = F.filter(
            indices(size(matches)), lambda i: kind.is_valid(matches[i])
        )
        return let(
            accumulate(lengths, add),
            lambda ends: transform(valid_idx, lambda i: build_mention(i, ends[i])),
        )

    mentions = let(
        regexp_extract_all(text, lit(kind.pattern), 0),
        lambda matches: let(
            split(text, kind.pattern), lambda gaps: locate(matches, gaps)
        ),
    )
    return when(text.rlike(kind.hint), mentions).otherwise(array())
