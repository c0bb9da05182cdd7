"""Find and drop documents that contain a benchmark passage, even a reformatted or edited one.

A benchmark is a `BenchmarkIndex`, or a table of `item_id` and `text` that is indexed with the default `MatchTolerance`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.functions.sql import to_aliased_columns
from marketbook.llm.benchmark_index import BenchmarkIndex
from marketbook.llm.corpus import stored
from marketbook.operators.joins import build_key_lookup
from marketbook.sources.scratch import new_scratch_folder


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame | BenchmarkIndex
) -> DataFrame:
    """Return one row per document and benchmark item where the document contains a passage of the item.

    Matching ignores case, whitespace and punctuation. Each row has `doc_id`, `text_hash`, `item_id`, the `start` and
    `end` code point offsets spanning the matches (accurate to within the edits), the minimum `edits` of any match, and
    `coverage`, the fraction of the item's passages that matched. The corpus is read once, regardless of benchmark size.

    Texts on both sides are searched in full, at any length. Null texts and texts with no letter or digit never match.
    Rows with the same id and text count once, and null ids are preserved. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    if isinstance(benchmark, DataFrame):
        benchmark = BenchmarkIndex.build(
            benchmark, new_scratch_folder(docs.sparkSession, "benchmark-index")
        )
    match_aggs = to_aliased_columns(
        start="int(min(start))", end="int(max(end))", edits="int(min(edits))"
    )
    matches = (
        stored(benchmark.occurrences(docs), "occurrences")
        .groupBy("doc_id", "text_hash", "passage")
        .agg(*match_aggs)
    )
    by_item = matches.join(benchmark.passages(), "passage").groupBy(
        "doc_id", "text_hash", "item_id", "item_hash"
    )
    return by_item.agg(
        *match_aggs, *to_aliased_columns(coverage="sum(times) / max(n_passages)")
    ).drop("item_hash")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame | BenchmarkIndex
) -> DataFrame:
    """Return each row's `doc_id` with a `contaminated` flag, sorted matching `item_ids` and their maximum `coverage`.

    Null and empty texts never match, and long texts are searched in full. Rows that share an id, including null, each
    get their combined matches. Other columns are ignored. Empty input gives no rows; an empty benchmark flags nothing.
    """
    overlaps = find_benchmark_overlaps(docs, benchmark).groupBy(
        F.col("doc_id").alias("found_in")
    )
    matches = overlaps.agg(
        *to_aliased_columns(
            item_ids="sort_array(collect_set(item_id))", coverage="max(coverage)"
        )
    )
    flags = to_aliased_columns(
        contaminated="coverage IS NOT NULL",
        item_ids="coalesce(item_ids, array())",
        coverage="coalesce(coverage, 0D)",
    )
    return (
        docs.select("doc_id")
        .join(matches, F.expr("doc_id <=> found_in"), "left")
        .select("doc_id", *flags)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame | BenchmarkIndex
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage, preserving all columns regardless of their names.

    Each row is evaluated on its own full text, even if its id is null, so duplicate rows are kept or dropped together.
    Null and empty texts are kept. Empty input gives no rows, and an empty benchmark drops nothing.
    """
    contaminated = build_key_lookup(
        find_benchmark_overlaps(docs, benchmark).select("doc_id", "text_hash")
    )
    join_condition = docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
        F.xxhash64(docs["text"]) == contaminated["text_hash"]
    )
    return docs.join(contaminated, join_condition, "left_anti")
