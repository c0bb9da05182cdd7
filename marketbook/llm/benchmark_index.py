"""A persisted q-gram index for a benchmark of any size, joined with a corpus in a single scan.

The index is a folder of three tables. `segments` holds the distinct item segments, hash-partitioned into shards.
`passages` maps each passage to the items that contain it. `screens` holds size-bounded bitmap filters of all q-grams.

The corpus scan keeps only the excerpts that pass the bitmap filters. A single shard is shipped with the tasks, so
nothing is shuffled. Otherwise, excerpts and shards are co-partitioned into cells that hold a bounded amount of each.
Shards keep whole passages together instead of partitioning by q-gram, because prose has dozens of q-gram matches per
character against a large benchmark: this way the matches are counted locally and are never shuffled.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.llm.arrays import (
    to_binary_array,
    to_list_array,
    find_run_bounds,
    slice_batches,
    to_utf8_bytes,
    rebatch_by_key,
)
from marketbook.llm.corpus import stored
from marketbook.llm.passages import (
    MatchTolerance,
    to_code_points,
    split_passages,
    iter_segments,
)
from marketbook.llm.qgram_filter import PassageIndex, QGramBitmap, excerpts
from marketbook.operators.joins import prepare_for_skew_join
from marketbook.sources import files

SHARD_CHARS = 2_000_000
SHARDS_PER_CELL = 16
EXCERPT_BYTES_PER_CELL = 32 << 20

_MIN_CELL_BYTES = 1 << 18
_SLICE_BYTES = 1 << 20
_PAGE_BYTES = 1 << 14
_ROW_KEY_COLUMNS = ("doc_id", "text_hash")
_EXCERPT_SCHEMA = "doc_id bigint, text_hash bigint, offset bigint, excerpt string"
_OCCURRENCE_SCHEMA = "doc_id bigint, text_hash bigint, passage bigint, edits bigint, start bigint, end bigint"


def _bitmap_size_bytes(grams: int, needed: int) -> int:
    """Return a power-of-two size. Single-gram matches need a far lower false positive rate, but such grams are few."""
    target_bytes, max_bytes = (
        (8 * grams, 64 << 20) if needed > 1 else (512 * grams, 4 << 20)
    )
    return min(max(1 << target_bytes.bit_length(), _PAGE_BYTES), max_bytes)


def _segment_items(
    tolerance: MatchTolerance, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split items into segments, each with its `passages` keys and the `q` and `needed` of its bitmap filter."""
    for batch in slice_batches(batches, "text", most=_SLICE_BYTES):
        if item_segments := list(iter_segments(batch["text"].to_pylist(), tolerance)):
            item_indices, segments = map(list, zip(*item_segments))
            passages = split_passages(*to_code_points(segments), tolerance)
            bounds = find_run_bounds(passages.segment)
            needed = np.where(
                passages.length == tolerance.passage_chars, passages.needed, 1
            )
            segment_columns = {
                "segment": segments,
                "q": passages.q[bounds[:-1]],
                "needed": needed[bounds[:-1]],
            }
            key_columns = {
                name: batch[name].take(item_indices)
                for name in ("item_id", "item_hash")
            }
            yield pa.record_batch(
                {
                    **key_columns,
                    **segment_columns,
                    "passages": to_list_array(passages.key, bounds),
                }
            )


def _build_bitmap_pages(
    shapes: Sequence[Sequence[int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build the bitmap filters for one partition's segments and yield their non-empty pages."""
    bitmaps = [
        QGramBitmap(q, needed, np.zeros(size, np.uint8)) for q, needed, size in shapes
    ]
    for batch in slice_batches(batches, "segment"):
        for bitmap in bitmaps:
            mask = pc.and_(
                pc.equal(batch["q"], bitmap.q), pc.equal(batch["needed"], bitmap.needed)
            )
            bitmap.add(batch["segment"].filter(mask).to_pylist())
    for bitmap_id, bitmap in enumerate(bitmaps):
        pages = bitmap.bits.reshape(-1, _PAGE_BYTES)
        page_ids = np.flatnonzero(pages.any(axis=1))
        bits = to_binary_array(
            pages[page_ids].ravel(), _PAGE_BYTES * np.arange(len(page_ids) + 1)
        )
        yield pa.record_batch(
            {
                "screen": np.full(len(page_ids), bitmap_id),
                "page": page_ids,
                "bits": bits,
            }
        )


def _merge_bitmap_pages(versions: pa.Table) -> pa.Table:
    bits = np.bitwise_or.reduce(
        to_utf8_bytes(versions["bits"].combine_chunks())[0].reshape(-1, _PAGE_BYTES)
    )
    return versions.select(["screen", "page"])[:1].append_column(
        "bits", pa.array([bits.tobytes()])
    )


def _extract_excerpts(
    screens: Sequence[QGramBitmap],
    tolerance: MatchTolerance,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", most=_SLICE_BYTES):
        row_indices, excerpt_columns = excerpts(batch["text"], screens, tolerance)
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in _ROW_KEY_COLUMNS}
            | excerpt_columns
        )


def _occurrences(
    index: PassageIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "excerpt", most=_SLICE_BYTES):
        row_indices, matches = index.find(batch["excerpt"])
        text_offsets = {
            bound: matches[bound] + batch["offset"].to_numpy()[row_indices]
            for bound in ("start", "end")
        }
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in _ROW_KEY_COLUMNS}
            | matches
            | text_offsets
        )


def _search_texts(
    segments: Sequence[str],
    screens: Sequence[QGramBitmap],
    tolerance: MatchTolerance,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _occurrences(
        PassageIndex(segments, tolerance),
        _extract_excerpts(screens, tolerance, batches),
    )


def _search_cells(
    slots: int, tolerance: MatchTolerance, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search rows sorted by `slot`. A cell's first slot holds its excerpts, and each other slot holds one shard."""
    current_cell, excerpt_batches = None, []
    for table in rebatch_by_key(batches, "slot"):
        slot_ids = table["slot"].to_numpy()
        for start, end in pairwise(find_run_bounds(slot_ids)):
            if slot_ids[start] % slots == 0:
                current_cell = slot_ids[start] // slots
                excerpt_batches = table[start:end].to_batches()
            elif slot_ids[start] // slots == current_cell:
                yield from _occurrences(
                    PassageIndex(table["segment"][start:end].to_pylist(), tolerance),
                    excerpt_batches,
                )


class BenchmarkIndex:
    """An index persisted to a folder by `build`, reusable across corpora and Spark sessions."""

    def __init__(self, spark: SparkSession, folder: str):
        if not (settings_json := files.read_marker(spark, f"{folder}/settings.json")):
            raise FileNotFoundError(f"{folder} holds no complete benchmark index.")
        self._spark = spark
        self._folder = folder
        self._settings = json.loads(settings_json)
        self.tolerance, self.shards = (
            MatchTolerance(**self._settings["tolerance"]),
            self._settings["shards"],
        )

    @classmethod
    def build(
        cls,
        benchmark: DataFrame,
        folder: str,
        tolerance: MatchTolerance = MatchTolerance(),
    ) -> "BenchmarkIndex":
        """Index all items (`item_id`, `text`), regardless of length, in a new folder accessible to all executors."""
        tolerance.check()
        items = (
            benchmark.filter("text != ''")
            .selectExpr("item_id", "make_valid_utf8(text) AS text")
            .distinct()
        )
        schema = f"""item_id {dict(items.dtypes)["item_id"]}, item_hash bigint,
                     segment string, q bigint, needed bigint, passages array<bigint>"""
        segmented = stored(
            assign(items, item_hash="xxhash64(text)").mapInArrow(
                partial(_segment_items, tolerance), schema
            ),
            "cut",
        )

        item_passages = segmented.selectExpr(
            "item_id", "item_hash", "explode(passages) AS passage"
        )
        item_sizes = segmented.groupBy("item_id", "item_hash").agg(
            *to_aliased_columns(n_passages="sum(size(passages))")
        )
        passage_counts = item_passages.groupBy(*item_passages.columns).agg(
            *to_aliased_columns(times="count(*)")
        )
        passage_counts.join(
            prepare_for_skew_join(item_sizes.drop("item_id").distinct()), "item_hash"
        ).write.parquet(f"{folder}/passages")

        segments = segmented.select("segment", "q", "needed").distinct()
        char_counts = sorted(
            segments.groupBy("q", "needed").agg(F.sum(F.length("segment"))).collect()
        )
        num_shards = sum(chars for _, _, chars in char_counts) // SHARD_CHARS + 1
        sharded = assign(segments, shard=f"pmod(xxhash64(segment), {num_shards})")
        sharded.repartition(num_shards, "shard").write.parquet(f"{folder}/segments")

        spark = benchmark.sparkSession
        shapes = [
            (q, needed, _bitmap_size_bytes(chars, needed))
            for q, needed, chars in char_counts
        ]
        build_pages = partial(_build_bitmap_pages, shapes)
        page_schema = "screen bigint, page bigint, bits binary"
        pages = spark.read.parquet(f"{folder}/segments").mapInArrow(
            build_pages, page_schema
        )
        pages.groupBy("screen", "page").applyInArrow(
            _merge_bitmap_pages, page_schema
        ).write.parquet(f"{folder}/screens")
        settings = {
            "tolerance": tolerance._asdict(),
            "shards": num_shards,
            "screens": shapes,
        }
        files.write_note(spark, f"{folder}/settings.json", json.dumps(settings))
        return cls(spark, folder)

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{name}")

    def _screens(self) -> list[QGramBitmap]:
        bitmaps = [
            QGramBitmap(q, needed, np.zeros(size, np.uint8))
            for q, needed, size in self._settings["screens"]
        ]
        for bitmap_id, page_id, bits in self._table("screens").collect():
            bitmaps[bitmap_id].bits.reshape(-1, _PAGE_BYTES)[page_id] = np.frombuffer(
                bits, np.uint8
            )
        return bitmaps

    def _join(self, candidates: DataFrame) -> DataFrame:
        """Find passages in candidate excerpts, hash-partitioned into lanes. A cell pairs a lane with a shard group."""
        total_bytes = (
            candidates.selectExpr("sum(octet_length(excerpt))").first()[0] or 0
        )
        parallelism = self._spark.sparkContext.defaultParallelism
        num_lanes = (
            max(
                total_bytes // EXCERPT_BYTES_PER_CELL,
                min(total_bytes // _MIN_CELL_BYTES, parallelism - 1),
            )
            + 1
        )
        num_groups = -(-self.shards // SHARDS_PER_CELL)
        slots = SHARDS_PER_CELL + 1
        lane_expr = f"pmod(xxhash64(doc_id, text_hash, offset), {num_lanes})"
        candidates = assign(
            candidates,
            lane=lane_expr,
            group=f"explode(sequence(0L, {num_groups - 1}))",
            place="0L",
        )
        shard_position = {
            "group": f"shard DIV {SHARDS_PER_CELL}",
            "place": f"shard % {SHARDS_PER_CELL} + 1",
        }
        segments = assign(
            self._table("segments"),
            lane=f"explode(sequence(0L, {num_lanes - 1}))",
            **shard_position,
        )
        cells = assign(
            candidates.unionByName(segments, allowMissingColumns=True),
            cell=f"int(lane * {num_groups} + group)",
        )
        partitioned = cells.repartitionById(num_lanes * num_groups, "cell")
        partitioned = partitioned.selectExpr(
            f"bigint(cell) * {slots} + place AS slot",
            *_ROW_KEY_COLUMNS,
            "offset",
            "excerpt",
            "segment",
        )
        search = partial(_search_cells, slots, self.tolerance)
        return partitioned.sortWithinPartitions("slot", "excerpt").mapInArrow(
            search, _OCCURRENCE_SCHEMA
        )

    def passages(self) -> DataFrame:
        """Return each `passage`'s count (`times`) per item (`item_id`, `item_hash`), with the item's `n_passages`."""
        return self._table("passages")

    def occurrences(self, docs: DataFrame) -> DataFrame:
        """Return the `start`, `end` and `edits` of each `passage` in each text, keyed by `doc_id` and `text_hash`."""
        text_expr = "make_valid_utf8(text) AS text"
        texts = docs.filter("text != ''").selectExpr(
            "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", text_expr
        )
        if self.shards > 1:
            candidates = texts.mapInArrow(
                partial(_extract_excerpts, self._screens(), self.tolerance),
                _EXCERPT_SCHEMA,
            )
            return self._join(stored(candidates, "excerpts"))
        segments = (
            self._table("segments").select("segment").toArrow()["segment"].to_pylist()
        )
        return texts.mapInArrow(
            partial(_search_texts, segments, self._screens(), self.tolerance),
            _OCCURRENCE_SCHEMA,
        )
