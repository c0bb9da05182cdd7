"""Expressions for tag arrays and their two string formats: `{"a","b"}` and `['a', 'b']`."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbook.functions.sql import let

_QUOTED_STRING_PATTERN = r'\x27(?:[^\x27\\]++|\\.)*+\x27|"(?:[^"\\]++|\\.)*+"'
_BRACKETED_LIST_PATTERN = rf"(?s)^\[\s*+(?:(?:{_QUOTED_STRING_PATTERN})\s*+(?:,\s*+(?:{_QUOTED_STRING_PATTERN})\s*+)*+)?\]\z"


def parse_tags(text: str) -> str:
    """Parse either tag format, preserving order and values. Other input returns null; nothing is evaluated as code."""
    unquoted = (
        r"""regexp_replace(substr(item, 2, length(item) - 2), r'\\([\\\x27"])', '$1')"""
    )
    return f"""CASE WHEN startswith({text}, '{{') THEN regexp_extract_all({text}, '"([^"]*)"', 1)
                    WHEN {text} RLIKE r'{_BRACKETED_LIST_PATTERN}'
                    THEN transform(regexp_extract_all({text}, r'(?s){_QUOTED_STRING_PATTERN}', 0), item -> {unquoted}) END"""


def format_tags(tags: str) -> str:
    """Serialize the non-null tags to a string that round-trips through `parse_tags`.

    The brace format cannot escape double quotes, so arrays containing one use the bracket format.
    """
    braced = """concat('{', array_join(transform(kept, tag -> concat('"', tag, '"')), ','), '}')"""
    escaped = r"""concat('"', regexp_replace(tag, r'[\\"]', r'\\$0'), '"')"""
    bracketed = f"concat('[', array_join(transform(kept, tag -> {escaped}), ', '), ']')"
    formatted = (
        f"""IF(exists(kept, tag -> contains(tag, '"')), {bracketed}, {braced})"""
    )
    return let("kept", f"filter({tags}, tag -> tag IS NOT NULL)", formatted)


def joined(items: str) -> str:
    """Join the non-null elements of an array with `|` for flat output."""
    return f"array_join({items}, '|')"


def topics(tags: str) -> str:
    """Lowercase and deduplicate the tags."""
    return f"array_distinct(transform({tags}, tag -> lower(tag)))"


def has_any_tag(tags: str, target_tags: Iterable[str]) -> Column:
    """Check whether any tag equals one of `target_tags`, ignoring case.

    Returns a Column rather than a SQL string because `target_tags` is user input.
    """
    target_array = F.lit([tag.lower() for tag in target_tags]).cast("array<string>")
    return F.arrays_overlap(F.expr(topics(tags)), target_array).eqNullSafe(True)
