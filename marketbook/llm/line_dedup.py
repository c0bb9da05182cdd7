"""Deduplicate multi-line blocks across a corpus using content-defined chunking. Everything runs in the JVM.

A rolling hash covers the two lines around each line break, and chunk boundaries fall at its local minima. Boundaries
therefore depend on nearby content rather than line numbers: a block at different offsets in two documents is chunked
identically, except for its leading and trailing lines. Those are recovered by extending each duplicate chunk over
adjacent matching lines. Each text is chunked several times with independent hashes, so even a short block is likely to
contain a complete chunk. Candidate matches are found by hash and then verified byte for byte.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.functions.sql import (
    assign,
    assign_once,
    let,
    to_aliased_columns,
    quoted,
)
from marketbook.llm.corpus import stored
from marketbook.llm.jaccard import MIN_SIMILARITY_PERCENT, SHINGLE_WORDS
from marketbook.operators.joins import build_key_lookup, prepare_for_skew_join
from marketbook.operators.ordered import latest_per_key

# Force a boundary after `MAX_CHUNK_LINES * radius` lines if the hash has no local minimum, e.g. in identical lines.
MAX_CHUNK_LINES = 8
NUM_CHUNKINGS = 4

_LINES_EXPR = r"split(text, '\n')"
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_SOURCE_KEY_COLUMNS = ["source_id", "source_hash"]


def _chunk_boundaries(radius: int) -> str:
    """Return SQL for the zero-based chunk starts in `hashes` for the seed `cutting`, followed by the line count."""
    break_hash = "xxhash64(shiftleft(hashes[line - 1], 1) ^ hash ^ cutting)"
    rolling_hashes = (
        f"transform(hashes, (hash, line) -> if(line > 0, {break_hash}, NULL))"
    )
    neighbors = [
        f"get(rolling, line + {offset})"
        for offset in range(-radius, radius + 1)
        if offset
    ]
    is_local_min = " AND ".join(
        f"get(rolling, line) < {neighbor}" for neighbor in neighbors
    )
    content_bounds = f"filter(sequence(0, size(rolling)), line -> line IN (0, size(rolling)) OR {is_local_min})"
    forced_bounds = f"sequence(cut, coalesce(get(found, place + 1) - 1, cut), {MAX_CHUNK_LINES * radius:d})"
    return let(
        "found",
        let("rolling", rolling_hashes, content_bounds),
        f"flatten(transform(found, (cut, place) -> {forced_bounds}))",
    )


def _array_range(values: str, first: str, last: str) -> str:
    """Return SQL for the elements from index `first` to `last` inclusive, in either direction.

    Out-of-range indices are skipped. Avoids `slice`, which would copy the whole array.
    """
    return f"array_compact(transform(sequence({first}, {last}), line -> get({values}, line)))"


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return `text_hash`, `size`, line `hashes` and non-blank flags (`filled`) for each multi-line row with an id."""
    texts = docs.select("doc_id", "text").filter(
        r"doc_id IS NOT NULL AND contains(text, '\n')"
    )
    return assign_once(texts, lines=_LINES_EXPR).selectExpr(
        "doc_id",
        "xxhash64(text) AS text_hash",
        "octet_length(text) AS size",
        "transform(lines, line -> xxhash64(line)) AS hashes",
        r"transform(lines, line -> line RLIKE r'[^ \t\r]') AS filled",
    )


def build_line_chunks(line_hashes: DataFrame, radius: int = 1) -> DataFrame:
    """Return the chunks with at least two non-blank lines from all chunking passes.

    Each chunk has `start` and `end` line offsets, a `hash`, and the hashes of the lines `before` it (in reverse order)
    and `after` it, up to the maximum extent of an adjacent chunk.
    """
    if radius < 1:
        raise ValueError("The radius must be at least 1.")
    # Pack each span into one integer because Spark deduplicates arrays of structs by pairwise comparison.
    radix = f"{MAX_CHUNK_LINES * radius + 1:d}L"
    spans = f"transform(sequence(1, size(cuts) - 1), at -> cuts[at - 1] * {radix} + cuts[at] - cuts[at - 1])"
    chunkings = f"transform(sequence(1, {NUM_CHUNKINGS}), cutting -> {let('cuts', _chunk_boundaries(radius), spans)})"
    start = f"int(span DIV {radix})"
    end = f"int(span DIV {radix} + span % {radix})"
    context_lines = (MAX_CHUNK_LINES + 1) * radius + 1
    is_multiline = (
        f"size(array_remove({_array_range('filled', start, f'{end} - 1')}, false)) > 1"
    )
    chunk = f"""({start} AS start, {end} AS end, xxhash64({_array_range("hashes", start, f"{end} - 1")}) AS hash,
        {_array_range("hashes", f"{start} - 1", f"greatest({start} - {context_lines}, -1)")} AS before,
        {_array_range("hashes", end, f"least({end} + {context_lines} - 1, size(hashes))")} AS after)"""
    chunks = f"transform(filter(array_distinct(flatten({chunkings})), span -> {is_multiline}), span -> {chunk})"
    return line_hashes.selectExpr(*_ROW_KEY_COLUMNS, "size", f"inline({chunks})")


def _count_matching_lines(side: str) -> str:
    """Return SQL that counts the consecutive lines on one side of a chunk that match its `first` occurrence."""
    match_flags = f"zip_with({side}, first.{side}, (own, other) -> own <=> other)"
    return f"int(array_position(array_append({match_flags}, false), false) - 1)"


def _find_line_matches(chunks: DataFrame) -> DataFrame:
    """Extend duplicate chunks and map each `line` to the row key and line offset of the chunk's first occurrence.

    `comparable` is true when the two texts differ but are similar in size.
    """
    duplicate_hashes = build_key_lookup(
        chunks.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = stored(chunks.join(duplicate_hashes, "hash", "left_semi"), "chunks")
    position = "(doc_id, text_hash, start)"
    first_occurrences = candidates.groupBy("hash").agg(
        *to_aliased_columns(first=f"min(({position} AS at, size, before, after))")
    )
    duplicates = candidates.join(
        prepare_for_skew_join(first_occurrences), "hash"
    ).filter(f"{position} != first.at")
    lines = assign(
        duplicates,
        line=f"explode(sequence(start - {_count_matching_lines('before')}, end - 1 + {_count_matching_lines('after')}))",
    )
    source_cols = to_aliased_columns(
        source_id="first.at.doc_id",
        source_hash="first.at.text_hash",
        shift="first.at.start - start",
    )
    is_comparable = "text_hash != first.at.text_hash AND least(size, first.size) > 0.7 * greatest(size, first.size)"
    return stored(
        lines.select(
            *_ROW_KEY_COLUMNS,
            "line",
            *source_cols,
            *to_aliased_columns(comparable=is_comparable),
        ).distinct(),
        "claims",
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "struct(*) AS row")


def _shingle_hashes_expr() -> str:
    """Return SQL for the distinct word shingle hashes of `text`, using the same shingles as the Jaccard join."""
    words = rf"regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), r'[^ \t-\r]+', 0)"
    shingle = ", ".join(f"get(words, at + {offset})" for offset in range(SHINGLE_WORDS))
    starts = f"sequence(0, greatest(size(words) - {SHINGLE_WORDS}, 0))"
    return let(
        "words",
        words,
        f"array_distinct(transform({starts}, at -> xxhash64({shingle})))",
    )


def _find_near_duplicates(candidates: DataFrame, shingles_df: DataFrame) -> DataFrame:
    """Return the (row, source) pairs that meet the Jaccard join's similarity threshold."""
    pairs = (
        candidates.filter("comparable")
        .select(*_ROW_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS)
        .distinct()
    )
    joined_df = pairs.join(shingles_df, _ROW_KEY_COLUMNS).join(
        shingles_df.toDF(*_SOURCE_KEY_COLUMNS, "others"), _SOURCE_KEY_COLUMNS
    )
    intersection_size = "size(array_intersect(shingles, others))"
    total_size = "(size(shingles) + size(others))"
    return joined_df.filter(
        f"{100 + MIN_SIMILARITY_PERCENT}L * {intersection_size} >= {MIN_SIMILARITY_PERCENT}L * {total_size}"
    ).select(*_ROW_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS)


def find_duplicate_lines(
    docs: DataFrame, radius: int = 1, spare_near_copies: bool = False
) -> DataFrame:
    """Return the zero-based indices (`gone`) of lines that duplicate earlier ones, per `doc_id` and `text_hash`.

    Only lines in candidate matches are fetched and shuffled. A match is accepted only if all its lines are byte-identical.
    """
    candidates = assign(
        _find_line_matches(
            build_line_chunks(stored(hash_lines(docs), "line-hashes"), radius)
        ),
        source_line="line + shift",
    )
    line_refs = candidates.select(*_ROW_KEY_COLUMNS, "line", "comparable").union(
        candidates.select(*_SOURCE_KEY_COLUMNS, "source_line", "comparable")
    )
    lines_to_fetch = line_refs.groupBy(*_ROW_KEY_COLUMNS).agg(
        *to_aliased_columns(wanted="collect_set(line)", comparable="any(comparable)")
    )
    texts = (
        _with_row_key(docs)
        .select(*_ROW_KEY_COLUMNS, "row.text")
        .join(
            build_key_lookup(line_refs.select(*_ROW_KEY_COLUMNS)),
            _ROW_KEY_COLUMNS,
            "left_semi",
        )
    )
    content_cols = to_aliased_columns(
        picked=let(
            "lines",
            _LINES_EXPR,
            "transform(wanted, line -> (line AS line, lines[line] AS content))",
        ),
        shingles=f"if({spare_near_copies} AND comparable, {_shingle_hashes_expr()}, NULL)",
    )
    content_df = stored(
        latest_per_key(texts, _ROW_KEY_COLUMNS, _ROW_KEY_COLUMNS)
        .join(lines_to_fetch, _ROW_KEY_COLUMNS)
        .select(*_ROW_KEY_COLUMNS, *content_cols),
        "lines",
    )

    lines = content_df.selectExpr(*_ROW_KEY_COLUMNS, "inline(picked)")
    source_lines = lines.toDF(*_SOURCE_KEY_COLUMNS, "source_line", "source_content")
    line_pairs = candidates.join(
        source_lines, [*_SOURCE_KEY_COLUMNS, "source_line"]
    ).join(lines, [*_ROW_KEY_COLUMNS, "line"])
    agg_cols = to_aliased_columns(
        equal="every(content = source_content)", lines="collect_list(line)"
    )
    matches = (
        line_pairs.groupBy(*_ROW_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS, "shift")
        .agg(*agg_cols)
        .filter("equal")
    )
    if spare_near_copies:
        near_duplicates = _find_near_duplicates(
            candidates, content_df.select(*_ROW_KEY_COLUMNS, "shingles").dropna()
        )
        matches = matches.join(
            near_duplicates, [*_ROW_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS], "left_anti"
        )
    return stored(
        matches.groupBy(*_ROW_KEY_COLUMNS).agg(
            *to_aliased_columns(gone="array_distinct(flatten(collect_list(lines)))")
        ),
        "removals",
    )


def remove_repeated_chunks(
    docs: DataFrame,
    radius: int = 1,
    count_as: str | None = None,
    spare_near_copies: bool = False,
) -> DataFrame:
    """Remove multi-line chunks of `text` that occur earlier in the corpus, preserving all rows and columns.

    The first occurrence (by `doc_id`, then position) is kept. Later ones are removed along with any adjacent lines that
    also match the first. A chunk needs two non-blank lines, so an isolated duplicate line is always kept. If `count_as`
    is set, a column of that name holds the number of lines removed per row. Raises ValueError if it already exists.

    Removing the shared lines from a near-duplicate would prevent it from being detected later. Set `spare_near_copies`
    if `drop_near_duplicates` runs downstream, to keep the lines shared by documents that it will match.

    A text becomes empty if all its lines are removed. Null or empty texts and rows with a null id are left unchanged,
    and texts are not truncated. Rows with the same id and text get the same result; rows that share only the id are
    ordered by text hash. Empty input returns no rows.
    """
    if count_as and count_as.lower() in map(str.lower, docs.columns):
        raise ValueError(f"The documents already have a column {count_as}.")
    removals = find_duplicate_lines(docs, radius, spare_near_copies)
    keyed_df = _with_row_key(docs)
    affected_keys = build_key_lookup(removals.select(*_ROW_KEY_COLUMNS))
    affected_df = keyed_df.join(affected_keys, _ROW_KEY_COLUMNS, "left_semi").join(
        removals, _ROW_KEY_COLUMNS
    )
    keyed_df = affected_df.unionByName(
        keyed_df.join(affected_keys, _ROW_KEY_COLUMNS, "left_anti"),
        allowMissingColumns=True,
    )

    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), gone), line -> lines[line])"
    columns = {name: f"row.{quoted(name)}" for name in docs.columns}
    columns["text"] = (
        rf"if(gone IS NULL, text, array_join({let('lines', _LINES_EXPR, retained_lines)}, '\n'))"
    )
    if count_as:
        columns[count_as] = "coalesce(array_size(gone), 0L)"
    return keyed_df.select("row", "row.text", "gone").select(
        *(F.expr(sql).alias(name) for name, sql in columns.items())
    )
