"""Exact substring deduplication against earlier documents, using a persistent, log-structured suffix array index.

Documents are added in batches. Each batch's suffix array is merge-scanned against the stored levels to find shared
anchors (`suffix_levels`), which are then extended to exact matches (`suffix_matches`). Following the Bentley-Saxe
method, levels hold 1, 2, 4, ... batches, and two levels of equal size are merged into one. For `n` batches, both the
number of levels and the number of rewrites per suffix are at most log2(n) + 1, and no text is indexed twice.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.llm import anchors, suffix_levels
from marketbook.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    byte_lengths,
    to_list_array,
    concat_ranges,
    bounds_to_row_indices,
    slice_batches,
    to_struct_array,
    to_utf8_bytes,
)
from marketbook.llm.blocks import COLOCATED_JOIN_CONF, join_blocks, write_blocks
from marketbook.llm.corpus import create_literal_df, deduplicate_by_id
from marketbook.llm.occurrences import KeyFrequencies, bucket_count, find_frequent_keys
from marketbook.llm.suffix_levels import PAGE_SCHEMA, RUN_SCHEMA
from marketbook.llm.suffix_matches import (
    SPAN_SCHEMA,
    merge_spans_by_row,
    find_duplicate_spans,
    group_candidates_by_document,
)
from marketbook.operators.joins import prepare_lookup_table, prepare_for_skew_join
from marketbook.session import JOB_SETTINGS, with_settings
from marketbook.sources import files
from marketbook.sources.scratch import new_scratch_folder

MIN_BYTES = 50
DEFAULT_NUM_BATCHES = 3

# Anchors this frequent are hot keys: their suffixes are distributed across all shards to avoid skew.
HOT_ANCHOR = 8192

_MAX_BUCKETS = 100_000
_TEXTS_SCHEMA = "doc_id bigint, text string, size int, digest binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"
_SETTINGS = (
    JOB_SETTINGS
    | COLOCATED_JOIN_CONF
    | {
        "spark.sql.parquet.compression.codec": "zstd",
        # Each page of a level is one large row, so keep Parquet and Arrow batches small.
        "spark.sql.parquet.columnarReaderBatchSize": "256",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
        # Every step materializes its result, so its shuffle files can be deleted to free disk space.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        data, bounds = to_utf8_bytes(batch["text"])
        span_rows = bounds_to_row_indices(
            counts_to_bounds(batch["spans"].value_lengths().fill_null(0).to_numpy())
        )
        merged_rows, starts, ends = merge_spans_by_row(
            span_rows,
            *(field.to_numpy() for field in batch["spans"].flatten().flatten()),
        )
        span_bounds = np.searchsorted(merged_rows, np.arange(len(bounds)))
        remaining_bytes = np.delete(
            data, concat_ranges(bounds[merged_rows] + starts, ends - starts)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": byte_lengths(batch["text"]),
                "removed": to_list_array(
                    to_struct_array(start=starts, end=ends), span_bounds
                ),
                "kept": to_binary_array(
                    remaining_bytes,
                    bounds - counts_to_bounds(ends - starts)[span_bounds],
                ),
            }
        )


class SuffixIndex:
    """An incremental index of all substrings of length `min_bytes`, stored in a folder accessible to all executors.

    The folder contains each batch's texts and duplicate spans, plus the index levels. Concurrent writers are not
    supported. A batch is committed once its manifest is written to `notes`, so an interrupted batch can simply be
    retried. Files are never overwritten or deleted; `unused_folders` lists the folders that are safe to remove.
    """

    def __init__(self, spark: SparkSession, folder: str, min_bytes: int = MIN_BYTES):
        if not anchors.MIN_WIDTH <= min_bytes <= anchors.MAX_WIDTH:
            raise ValueError(
                f"min_bytes must be from {anchors.MIN_WIDTH} to {anchors.MAX_WIDTH}."
            )
        self._spark = with_settings(spark, _SETTINGS)
        self._width = min_bytes
        self._folder = files.qualify_path(spark, folder)
        if self._state()["min_bytes"] != min_bytes:
            raise ValueError(
                f"The index in {folder} was made for {self._state()['min_bytes']} bytes."
            )

    def _state(self) -> dict:
        for name in reversed(
            files.list_visible_names(self._spark, f"{self._folder}/notes")
        ):
            if manifest := files.read_marker(
                self._spark, f"{self._folder}/notes/{name}"
            ):
                return json.loads(manifest)
        buckets = min(
            int(self._spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS
        )
        return {
            "min_bytes": self._width,
            "buckets": buckets,
            "last_id": None,
            "batches": [],
            "levels": [],
        }

    def _read(self, names: Sequence[str], part: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{name}/{part}" for name in names)
        )

    def _pages(self, level: str, role: str) -> DataFrame:
        return self._read([level], "", f"n bigint, {PAGE_SCHEMA}, role string").filter(
            F.col("role") == role
        )

    def _with_texts(
        self, df: DataFrame, batches: Sequence[str], buckets: int, how: str
    ) -> DataFrame:
        joined_batches = (
            join_blocks(df, f"{self._folder}/{batch}/texts", buckets, how)
            for batch in batches
        )
        return reduce(DataFrame.union, joined_batches)

    def levels(self) -> list[dict]:
        """Return each level's `folder` and its `batches` and `suffixes` counts, oldest and largest first."""
        return self._state()["levels"]

    def unused_folders(self) -> list[str]:
        """List folders orphaned by level compaction or interrupted runs. Do not call while a batch is being added."""
        referenced = {
            "notes",
            *self._state()["batches"],
            *(level["folder"] for level in self.levels()),
        }
        return [
            f"{self._folder}/{name}"
            for name in files.list_visible_names(self._spark, self._folder)
            if name not in referenced
        ]

    def add(self, docs: DataFrame) -> None:
        """Index a batch and store its duplicate spans. All of its ids must be greater than those already indexed.

        Each call scans all levels once and rereads the existing texts once to verify matches, so prefer large batches.
        Texts are not shuffled. An empty batch leaves the index unchanged.
        """
        state = self._state()
        batch = f"batch-{uuid.uuid4().hex}"
        batches = [*state["batches"], batch]
        docs_with_metadata = assign(
            deduplicate_by_id(docs),
            size="octet_length(text)",
            digest="unhex(sha2(text, 256))",
        )
        write_blocks(
            docs_with_metadata, f"{self._folder}/{batch}/texts", state["buckets"]
        )
        new_docs = self._read([batch], "texts", _TEXTS_SCHEMA)
        all_docs = self._read(batches, "texts", _TEXTS_SCHEMA)
        first_id, last_id, total_bytes = new_docs.selectExpr(
            "min(doc_id)", "max(doc_id)", "sum(size)"
        ).first()
        if first_id is None:
            return
        if state["batches"] and first_id <= state["last_id"]:
            raise ValueError(
                f"The ids of a new batch must exceed {state['last_id']}, but they start at {first_id}."
            )

        # Skip indexing exact duplicates: they are removed in full and never hold the first occurrence of a substring.
        duplicate_groups = (
            all_docs.groupBy("digest")
            .agg(*to_aliased_columns(original="min(doc_id)", n="count(*)"))
            .filter("n > 1")
        )
        exact_duplicates = new_docs.join(
            prepare_for_skew_join(duplicate_groups), "digest"
        ).filter(f"doc_id > original AND size >= {self._width:d}")
        exact_duplicates = prepare_lookup_table(
            exact_duplicates.selectExpr("doc_id", "0 AS start", "size AS end")
        )
        docs_to_index = new_docs.select("doc_id", "text").join(
            exact_duplicates, "doc_id", "left_anti"
        )
        levels, hot_anchors = self._grow(state["levels"], docs_to_index, total_bytes)

        shared_pages = self._pages(levels[-1]["folder"], "shared")
        candidate_docs = self._with_texts(
            group_candidates_by_document(shared_pages),
            batches,
            state["buckets"],
            "inner",
        )
        spans = find_duplicate_spans(
            candidate_docs,
            self._width,
            hot_anchors,
            shared_pages.agg(F.sum("n")).first()[0] or 0,
        )
        spans.filter(F.col("doc_id") >= first_id).unionByName(
            exact_duplicates
        ).write.parquet(f"{self._folder}/{batch}/spans")

        state |= {"last_id": last_id, "batches": batches, "levels": levels}
        files.write_note(
            self._spark,
            f"{self._folder}/notes/{len(batches):09d}.json",
            json.dumps(state),
        )

    def _grow(
        self, levels: list[dict], texts: DataFrame, size: int
    ) -> tuple[list[dict], KeyFrequencies]:
        """Merge-scan new texts against the existing levels and return the updated levels and the hot anchors."""
        merge_start, n_batches = len(levels), 1
        while merge_start and levels[merge_start - 1]["batches"] == n_batches:
            merge_start = merge_start - 1
            n_batches = 2 * n_batches

        existing_pages = [self._pages(level["folder"], "level") for level in levels]
        hot_anchors = find_frequent_keys(
            texts, partial(suffix_levels.text_fingerprints, self._width), HOT_ANCHOR
        )
        if existing_pages:
            keys = reduce(DataFrame.union, existing_pages).selectExpr("keys AS text")
            hot_anchors = KeyFrequencies(
                *map(
                    np.append,
                    hot_anchors,
                    find_frequent_keys(
                        keys, suffix_levels.stored_fingerprints, HOT_ANCHOR
                    ),
                )
            )
        n_shards = bucket_count(
            texts,
            2 * sum(level["suffixes"] for level in levels) + 8 * size // self._width,
        )
        runs = texts.mapInArrow(
            partial(
                suffix_levels.deal_texts,
                self._width,
                len(levels),
                hot_anchors,
                n_shards,
            ),
            RUN_SCHEMA,
        )
        for level_index, pages in enumerate(existing_pages):
            runs = runs.union(
                pages.mapInArrow(
                    partial(
                        suffix_levels.deal_pages, level_index, hot_anchors, n_shards
                    ),
                    RUN_SCHEMA,
                )
            )

        folder = f"level-{uuid.uuid4().hex}"
        scan_partition = partial(
            suffix_levels.merge_scan, len(levels), merge_start, hot_anchors
        )
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        sorted_runs = runs.repartitionById(n_partitions, "shard").sortWithinPartitions(
            "shard", "level"
        )
        pages = sorted_runs.mapInArrow(
            scan_partition, f"role string, n bigint, {PAGE_SCHEMA}"
        )
        pages.write.partitionBy("role").parquet(f"{self._folder}/{folder}")
        n_suffixes = self._pages(folder, "level").agg(F.sum("n")).first()[0] or 0
        return [
            *levels[:merge_start],
            {"folder": folder, "batches": n_batches, "suffixes": n_suffixes},
        ], hot_anchors

    def cleaned(self, first_batch: int = 0) -> DataFrame:
        """Return documents from `first_batch` onward (-1 for the latest), cleaned as in `remove_repeated_passages`."""
        state = self._state()
        if not (batches := state["batches"][first_batch:]):
            return create_literal_df(self._spark, [], _RESULT_SCHEMA)
        spans = (
            self._read(batches, "spans", SPAN_SCHEMA)
            .repartition("doc_id")
            .groupBy("doc_id")
        )
        spans = spans.agg(*to_aliased_columns(spans="collect_list((start, end))"))
        return self._with_texts(spans, batches, state["buckets"], "left").mapInArrow(
            _remove_spans, _RESULT_SCHEMA
        )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_bytes`, `removed` (maximal UTF-8 byte spans, end exclusive) and `kept` (the remaining bytes,
    which may include partial multi-byte characters). Substrings are compared byte by byte on the original input. They
    never cross document boundaries, and repeats within a single document are preserved. Documents are added to a new
    `SuffixIndex` in ascending id order; the number of `batches` does not affect the result.

    Null text is treated as empty, and texts are indexed without truncation. Rows with a null id are dropped and the rest
    are deduplicated by id, keeping the lexicographically greatest text. Other columns are ignored, and empty input
    returns no rows.
    """
    index = SuffixIndex(
        docs.sparkSession,
        new_scratch_folder(docs.sparkSession, "suffix-index"),
        min_bytes,
    )
    quantiles = [batch_number / batches for batch_number in range(1, batches + 1)]
    last_ids = docs.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or []
    doc_id = F.col("doc_id")
    for above_lower_bound, above_upper_bound in pairwise(
        [F.lit(True), *(doc_id > last_id for last_id in last_ids[:-1]), F.lit(False)]
    ):
        index.add(docs.filter(above_lower_bound & ~above_upper_bound))
    return index.cleaned()
