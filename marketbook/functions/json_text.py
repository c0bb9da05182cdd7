"""Strict JSON parsing that never returns partial results."""

from marketbook.functions.sql import let


def parse_json(text: str, kind: str) -> str:
    """Parse `text` as type `kind`, returning null unless it is exactly one JSON document matching that schema.

    `from_json` accepts a single object as an array, so the input is parsed as the first element of a two-element array.
    It also ignores trailing content and syntax errors in nested fields, so `json_array_length` validates the input
    first. That check appends a different number of elements because malformed input could close the array early.
    """
    is_valid = f"json_array_length(concat('[', {text}, ',0,0,0,0,0,0,0]')) = 8"
    wrapped_json = f"IF({is_valid}, concat('[', {text}, ',null]'), NULL)"
    items = (
        f"from_json({wrapped_json}, 'array<{kind}>', map('allowSingleQuotes', 'false'))"
    )
    return let(
        "items",
        items,
        "IF(array_size(items) = 2 AND get(items, 1) IS NULL, get(items, 0), NULL)",
    )


def to_map_keep_last(entries: str, key: str) -> str:
    """Convert an array of structs to a map, deduplicating on the `key` field and keeping the last entry."""
    sorted_entries = f"sort_array(transform(entries, (e, i) -> named_struct('key', e.{key}, 'index', i, 'entry', e)))"
    last_per_key = let(
        "runs",
        sorted_entries,
        "filter(runs, (run, i) -> run.key IS DISTINCT FROM get(runs, i + 1).key).entry",
    )
    deduplicated = f"IF(array_size(array_distinct(entries.{key})) = array_size(entries), entries, {last_per_key})"
    return let("entries", entries, f"map_from_entries({deduplicated})")
