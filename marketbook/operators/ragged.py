"""Operators for raw JSON lines with no fixed schema: line validation and schema drift in catalog records."""

import json
import zlib
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook import schemas
from marketbook.functions.json_text import to_map_keep_last, parse_json
from marketbook.functions.sql import assign, assign_once, let, to_aliased_columns, is_in
from marketbook.functions.tags import format_tags
from marketbook.operators.catalog import encode_market_times, summarize_tokens
from marketbook.operators.flat import (
    CELLS,
    clean_nulls,
    nested_to_json,
    pack_cells,
    unpack_cells,
)
from marketbook.operators.ordered import with_ordinal

MISSING_VALUE = "N/A"

# Columns that order records within a load. Lines are ordered by line ID rather than by pull, so `_pull` is always 0.
RECORD_LINEAGE_COLUMNS = ("_pull", "_line", "_position")

_DECLARED_SCHEMAS = {
    ("catalog", "document"): schemas.build_page_schema(),
    ("catalog", "market"): schemas.CATALOG_ENTRY,
    ("catalog", "token"): schemas.TOKEN,
    ("book", "document"): schemas.BOOK_DOCUMENT,
    ("book", "level"): schemas.BOOK_LEVEL,
    ("spot", "document"): schemas.DEPTH_DOCUMENT,
}

_ENVELOPE_SCHEMA = """struct<retrieve_time string, token_id string, currency_pair string,
                     data array<string>, bids array<string>, asks array<string>>"""


def classify_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines, adding each line's delivery count and its `reason` from `with_rejection_reason`."""
    return with_rejection_reason(
        lines.groupBy("line_id", "feed", "line").agg(
            *to_aliased_columns(n_deliveries="count(*)")
        )
    )


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add `reason`: the first validation check that `line` fails for its `feed`, or null if the line is valid."""
    reason = rf"""CASE
        WHEN line IS NULL OR line NOT RLIKE r'(?U)\S' THEN 'blank'
        WHEN document IS NULL THEN 'corrupt'
        WHEN ({is_in("feed", schemas.LINE_FEEDS)}) IS NOT TRUE THEN 'unknown_feed'
        WHEN IF(feed = 'catalog', document.data IS NULL, document.bids IS NULL AND document.asks IS NULL)
            THEN 'no_payload'
        WHEN document.retrieve_time IS NULL
          OR feed = 'book' AND document.token_id IS NULL
          OR feed = 'spot' AND document.currency_pair IS NULL THEN 'no_key'
        END"""
    return assign(
        assign_once(lines, document=parse_json("line", _ENVELOPE_SCHEMA)), reason=reason
    ).drop("document")


def _extract_json_objects(json_expr: str, key: str) -> str:
    """Build SQL that extracts the array at `key`, returning objects as JSON strings and other elements as null.

    Once parsed as text, a string starting with a brace is indistinguishable from an object. Element types are
    therefore checked against a copy with those braces masked.
    """

    def parse_array(source: str) -> str:
        return f"{parse_json(source, f'struct<{key} array<string>>')}.{key}"

    quoted_brace = r"""r'"(\{|\\u007[bB])'"""
    masked = f"""IF({json_expr} RLIKE {quoted_brace}, {parse_array(f"regexp_replace({json_expr}, {quoted_brace}, '\"_')")}, listed)"""
    return let(
        "listed",
        parse_array(json_expr),
        f"zip_with(listed, {masked}, (item, mask) -> IF(mask LIKE '{{%', item, NULL))",
    )


def _fields(json_expr: str) -> str:
    """Build SQL that parses a JSON object into a string map.

    Strings are unchanged, booleans become `True` or `False`, and other values become compact JSON.
    """
    values = f"map_values(from_json({json_expr}, 'map<string, variant>'))"
    is_boolean = f"transform({values}, value -> to_json(value) IN ('true', 'false'))"
    entries = f"""zip_with(map_entries(from_json({json_expr}, 'map<string, string>')), coalesce({is_boolean}, array()),
        (field, flag) -> struct(field.key AS key, IF(flag, initcap(field.value), field.value) AS value))"""
    return to_map_keep_last(entries, "key")


def parse_catalog_records(lines: DataFrame) -> DataFrame:
    """Parse distinct, well-formed catalog lines into one row per market, with all its keys in the `fields` map."""
    pages = lines.filter("feed = 'catalog'").select("line_id", "line").distinct()
    records = pages.selectExpr(
        "line_id",
        f"posexplode({_extract_json_objects('line', 'data')}) AS (position, record)",
    )
    records = assign(records.filter("record IS NOT NULL"), position="position + 1")
    return assign_once(records, fields=_fields("record")).filter("fields IS NOT NULL")


def with_token_fields(records: DataFrame) -> DataFrame:
    """Add a `token_K` entry to `fields` for each token key K, joining the tokens' values in order.

    Missing values are filled with `N/A`. If no token has a value for K, the entry is null.
    """
    token_objects = f"array_compact({_extract_json_objects('record', 'tokens')})"
    tokens = f"coalesce(array_compact(transform({token_objects}, token -> {_fields('token')})), array())"
    joined_values = f"""IF(exists(tokens, token -> token[key] IS NOT NULL),
                    array_join(transform(tokens, token -> token[key]), ', ', '{MISSING_VALUE}'), NULL)"""
    keys = "array_distinct(flatten(transform(tokens, token -> map_keys(token))))"
    token_entries = f"transform({keys}, key -> struct(concat('token_', key) AS key, {joined_values} AS value))"
    fields = to_map_keep_last(f"concat(map_entries(fields), {token_entries})", "key")
    return assign(assign(records, tokens=tokens), fields=fields).drop(
        "tokens", "record"
    )


def profile_column_completeness(records: DataFrame) -> DataFrame:
    """Count absent, null and non-null values for each record key, and add its ordinal in binary sort order."""
    values = records.selectExpr("explode(fields) AS (column_name, value)")
    counts = values.groupBy("column_name").agg(
        *to_aliased_columns(n_null="count_if(value IS NULL)", n_filled="count(value)")
    )
    profile = with_ordinal(counts, ["column_name"]).withColumn(
        "n_records", records.selectExpr("count(*)").scalar()
    )
    absent_expr = "n_records - n_null - n_filled AS n_absent"
    return profile.selectExpr(
        "column_name", "int(ordinal) AS ordinal", absent_expr, "n_null", "n_filled"
    )


def collect_record_keys(records: DataFrame) -> list[str]:
    """Collect the distinct keys across all records as a sorted list."""
    return sorted(
        row[0]
        for row in records.selectExpr("explode(map_keys(fields))").distinct().collect()
    )


def column_names(
    keys: Iterable[str],
    existing_columns: Iterable[str] = (),
    reserved: Collection[str] = (),
) -> dict[str, str]:
    """Map each key to a column name, using the key itself if it is valid alongside `existing_columns`.

    Spark column names are case-insensitive, and `reserved` and underscore-prefixed names are for internal metadata.
    Conflicting keys get a hash suffix derived only from the key, so every load resolves to the same column.
    """
    canonical_names = {name.lower(): name for name in existing_columns}
    names = {}
    for key in keys:
        is_valid = (
            key[:1] not in ("", "_")
            and key.lower() not in reserved
            and canonical_names.setdefault(key.lower(), key) == key
        )
        names[key] = key if is_valid else _with_hash_suffix(key)
    return names


def _with_hash_suffix(key: str) -> str:
    return f"{key}_{zlib.crc32(key.encode()):08x}"


def key_of(column: str) -> str:
    """Return the original key for a column name generated by `column_names`."""
    stem = column.rpartition("_")[0]
    return stem if _with_hash_suffix(stem) == column else column


def concat_key_value_pairs(
    df: DataFrame, columns: Iterable[str], output_column: str
) -> DataFrame:
    """Replace `columns` with one `|`-delimited string of `key=value` pairs, sorted by key and skipping nulls."""
    sorted_columns = sorted(columns, key=key_of)
    prefixes = F.from_json(
        F.lit(json.dumps([f"{key_of(column)}=" for column in sorted_columns])),
        "array<string>",
    )
    joined_pairs = F.array_join(
        F.zip_with(prefixes, CELLS, lambda prefix, value: F.concat(prefix, value)), "|"
    )
    return (
        pack_cells(df, sorted_columns)
        .withColumn(output_column, joined_pairs)
        .drop(CELLS)
    )


def with_cells(
    records: DataFrame, keys: Collection[str], default_expr: str = "NULL"
) -> DataFrame:
    """Replace `fields` with the `CELLS` array: one value per key, using `default_expr` for missing keys.

    All cells are filled in a single pass over a record's fields, so the cost is linear rather than quadratic.
    """
    key_map = F.from_json(
        F.lit(json.dumps(dict.fromkeys(keys, True))), "map<string, boolean>"
    )
    wrapped_fields = "transform_values(fields, (key, value) -> array(value))"
    cells = f"map_values(map_zip_with(_wanted, {wrapped_fields}, (key, wanted, box) -> IF(box IS NULL, {default_expr}, box[0])))"
    packed = assign_once(
        records.withColumn("_wanted", key_map),
        **{CELLS: f"slice({cells}, 1, {len(keys)})"},
    )
    return packed.drop("fields", "_wanted")


def align_schema(records: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Project records onto one string column per key in `names`, filling missing keys with `N/A`."""
    return unpack_cells(
        with_cells(records.select("fields"), names, repr(MISSING_VALUE)),
        list(names.values()),
    )


def flatten_records(records: DataFrame, new_keys: Collection[str]) -> DataFrame:
    """Flatten records to the raw market table schema, with the values of `new_keys` in `CELLS`."""
    declared_fields = {name: f"fields['{name}']" for name in schemas.CATALOG_ENTRY}
    declared_fields["tags"] = format_tags(
        parse_json(declared_fields["tags"], "array<string>")
    )
    declared_fields["tokens"] = parse_json(
        declared_fields["tokens"], schemas.TOKEN_LIST
    )
    entries = records.select(
        "fields",
        *to_aliased_columns(
            _pull="0", _line="line_id", _position="position", **declared_fields
        ),
    )
    # Store the raw token list to preserve any undeclared token keys.
    flattened = assign(
        encode_market_times(summarize_tokens(entries)), tokens="fields['tokens']"
    )
    flattened = nested_to_json(clean_nulls(flattened), {"rewards": "{}"})
    return with_cells(
        flattened.select(*RECORD_LINEAGE_COLUMNS, *schemas.MARKETS_RAW, "fields"),
        new_keys,
    )


def undeclared_fields(
    valid_lines: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Detect schema drift: report keys missing from the feed's schema, grouped by `group_keys`, `feed` and `place`.

    `place` is the top-level `document`, a catalog `market` or `token`, or a book `level`. Keys are matched exactly.
    Each row has the number of objects containing the key, the first line ID, and the JSON types of its values.
    """

    def tag_with_place(place: str, objects_expr: str) -> str:
        return f"transform(array_compact(coalesce({objects_expr}, array())), text -> struct('{place}' AS place, text))"

    object_arrays = [
        tag_with_place("document", "array(line)"),
        tag_with_place(
            "market",
            f"IF(feed = 'catalog', {_extract_json_objects('line', 'data')}, NULL)",
        ),
    ]
    object_arrays += [
        tag_with_place(
            "level", f"IF(feed = 'book', {_extract_json_objects('line', side)}, NULL)"
        )
        for side in ("bids", "asks")
    ]
    passthrough_columns = [*group_keys, "feed", "line_id"]
    objects = valid_lines.selectExpr(
        *passthrough_columns,
        f"inline(concat({', '.join(object_arrays)})) AS (outer_place, object)",
    )
    tokens = tag_with_place(
        "token",
        f"IF(outer_place = 'market', {_extract_json_objects('object', 'tokens')}, NULL)",
    )
    objects = objects.selectExpr(
        *passthrough_columns,
        f"inline(array_append({tokens}, (outer_place AS place, object AS text)))",
    )

    schema_cases = " ".join(
        f"WHEN '{feed} {place}' THEN array{tuple(keys)}"
        for (feed, place), keys in _DECLARED_SCHEMAS.items()
    )
    undeclared_keys = f"array_except(json_object_keys(text), CASE concat(feed, ' ', place) {schema_cases} END)"
    drifted_objects = assign_once(objects, unknown=undeclared_keys).filter(
        "size(unknown) > 0"
    )
    fields = assign(
        assign_once(drifted_objects, typed="from_json(text, 'map<string, variant>')"),
        field="explode(unknown)",
    )
    json_type = """CASE left(coalesce(schema_of_variant(typed[field]), 'VOID'), 4)
        WHEN 'ARRA' THEN 'array' WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'OBJE' THEN 'object' WHEN 'STRI' THEN 'string' ELSE 'number' END"""
    json_types = f"array_join(sort_array(collect_set({json_type})), '|')"
    aggregations = to_aliased_columns(
        n_objects="count(*)", first_line_id="min(line_id)", json_types=json_types
    )
    return fields.groupBy(*group_keys, "feed", "place", "field").agg(*aggregations)
