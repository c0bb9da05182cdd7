"""An exact self-join of documents on the Jaccard similarity of their word shingles, using set-relation skipping.

Both kinds of skipping come from Wang et al., "Leveraging set relations in exact set similarity join" (2017):

- Index-level skipping: postings are skipped in blocks based on their position; see `jaccard_index`.
- Answer-level skipping: a set that is very similar to a *pivot* joins a *family* and is stored as a diff against that
  pivot. Only pivots are intersected. Each member's overlaps are derived from its pivot's; see `jaccard_answers`. Large
  families get a separate index over their diffs; see `jaccard_differences`.

Shingle frequencies are first counted across the corpus. They order the index and determine each set's `reach`: the size
of the largest set it could be linked with, given how many of its shingles are unique to it. Identical sets are
deduplicated throughout. The choice of pivots affects only performance, not the result.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    to_list_array,
    mix64,
    reduce_rows,
    slice_batches,
)
from marketbook.llm.corpus import deduplicate_by_id, stored
from marketbook.llm.jaccard_answers import (
    DIFFERENCE_SCHEMA,
    EDGE_COLUMNS,
    LINK_COLUMNS,
    with_other_prefix,
    compare_bundles,
    differences,
    every_link,
    bigint_schema,
    spanning_edges,
)
from marketbook.llm.jaccard_differences import (
    required_bundle_count,
    compare_lists,
    filter_long_lists,
    shortlists,
)
from marketbook.llm.jaccard_index import find_candidate_family_pairs
from marketbook.llm.occurrences import (
    KeyFrequencies,
    bucket_count,
    find_frequent_keys,
    find_shared_keys,
)
from marketbook.llm.shingles import shingle_sets
from marketbook.operators.groups import EDGES_PER_CHUNK, connected_components
from marketbook.operators.joins import (
    build_key_lookup,
    prepare_lookup_table,
    prepare_for_skew_join,
)
from marketbook.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

# A family is compared directly with its paired families if they total at most this many bundles and members. Indexing
# a member costs about as much as that many comparisons.
FEW_BUNDLES, FEW_MEMBERS = 64, 4096

_HOT_SHINGLE = 8192
_NUM_MINHASH_BANDS = 6
_PAIR_COLUMNS = ["family", "other_family"]
_SIZE_FILTER = "size <= other_reach AND other_size <= reach"


def _compute_signatures(
    width: int, hot: KeyFrequencies, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each set's sizes, 128-bit digest and `hints`: two-row MinHash bands that near duplicates often share."""
    multipliers = mix64(
        np.arange(1, 2 * _NUM_MINHASH_BANDS + 1, dtype=np.uint64)
    ) | np.uint64(1)
    for batch in slice_batches(batches, "text"):
        shingles, bounds = shingle_sets(batch["text"], width)
        digests = np.column_stack(
            [
                reduce_rows(np.add, values, bounds)
                for values in (shingles, mix64(shingles + HASH_MULTIPLIER))
            ]
        )
        minhashes = np.column_stack(
            [
                reduce_rows(np.minimum, shingles * multiplier, bounds)
                for multiplier in multipliers
            ]
        )
        hot_counts = hot.of(shingles)
        band_hashes = mix64(minhashes[:, ::2]) + minhashes[:, 1::2]
        row_offsets = np.arange(len(bounds))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(bounds),
                "n_hot": reduce_rows(np.add, hot_counts > 0, bounds),
                "hot_spread": reduce_rows(
                    np.add, np.log(np.maximum(hot_counts, 1)), bounds
                ),
                "digest": to_binary_array(
                    digests.ravel().view(np.uint8), 16 * row_offsets
                ),
                "hints": to_list_array(
                    band_hashes.ravel().view(np.int64), _NUM_MINHASH_BANDS * row_offsets
                ),
            }
        )


def _assign_set_ids(texts: DataFrame, width: int, hot: KeyFrequencies) -> DataFrame:
    """Return each document's signature and `set_id`, the minimum id among documents with the same shingle set."""
    schema = "doc_id bigint, size bigint, n_hot bigint, hot_spread double, digest binary, hints array<bigint>"
    signatures = materialize(
        texts.mapInArrow(partial(_compute_signatures, width, hot), schema)
    )
    set_ids = (
        signatures.filter("size > 0")
        .groupBy("digest")
        .agg(*to_aliased_columns(set_id="min(doc_id)"))
    )
    return materialize(
        assign(
            signatures.join(prepare_for_skew_join(set_ids), "digest", "left"),
            set_id="coalesce(set_id, doc_id)",
        )
    )


def _filter_candidate_sets(
    signatures: DataFrame, shared: DataFrame, percent: int
) -> DataFrame:
    """Return the distinct sets with enough shared shingles to be linked, each with its rows from `find_shared_keys`.

    A set's `centrality` measures how frequent its shingles are. Among near duplicates, it is highest for the original.
    """
    shared_aggs = to_aliased_columns(
        n_shared="sum(size(tags))",
        spread="sum(aggregate(counts, 0D, (total, count) -> total + ln(count)))",
        shared="collect_list(struct(bucket, tags, counts))",
    )
    shared_stats = shared.repartition("doc_id").groupBy("doc_id").agg(*shared_aggs)
    sets = signatures.filter("doc_id = set_id AND size > 0").join(
        shared_stats, "doc_id", "left"
    )
    candidates = assign(sets, n_shared="n_hot + coalesce(n_shared, 0)").filter(
        f"100 * n_shared >= {percent:d} * size"
    )
    reach_expr = f"n_shared * {100 + percent:d} DIV {percent:d} - size AS reach"
    centrality_expr = "(hot_spread + coalesce(spread, 0)) / size AS centrality"
    return stored(
        candidates.selectExpr(
            "set_id", "size", reach_expr, centrality_expr, "hints", "shared"
        ),
        "sets",
    )


def _proposed_pivots(sets: DataFrame, percent: int) -> DataFrame:
    """Map each `set_id` to the most central set sharing a MinHash band (`pivot_id`). Pivots map to themselves."""
    bands = sets.selectExpr(
        "set_id",
        "size",
        "explode(hints) AS hint",
        "struct(centrality, size, set_id) AS rank",
    )
    with_leaders = bands.join(
        prepare_for_skew_join(
            bands.groupBy("hint").agg(*to_aliased_columns(leader="max(rank)"))
        ),
        "hint",
    )
    candidates = with_leaders.filter(
        f"100 * least(size, leader.size) >= {percent:d} * greatest(size, leader.size)"
    )
    best_pivots = (
        candidates.groupBy("set_id")
        .agg(*to_aliased_columns(pivot_id="max(leader).set_id"))
        .filter("set_id != pivot_id")
    )
    assignments = best_pivots.selectExpr(
        "explode(array(set_id, pivot_id)) AS set_id", "pivot_id"
    )
    return assignments.groupBy("set_id").agg(
        *to_aliased_columns(
            pivot_id="if(any(set_id = pivot_id), set_id, max(pivot_id))"
        )
    )


def _group_into_families(members: DataFrame, *keys: str) -> DataFrame:
    """Group members by `keys`. Each `family` takes its minimum set id and is split into bundles (`part` of `parts`)."""
    families = members.groupBy(*keys).agg(
        *to_aliased_columns(family="min(set_id)", parts=required_bundle_count())
    )
    part_expr = "if(set_id = pivot_id, 0, pmod(xxhash64(set_id), parts))"
    return materialize(
        assign(members.join(prepare_lookup_table(families), list(keys)), part=part_expr)
    )


def _split_families(
    pairs: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each paired family into its largest node and the rest, and return the updated pairs and members."""
    paired_families = build_key_lookup(
        pairs.selectExpr("explode(array(family, other_family)) AS family")
    )
    members = (
        members.join(paired_families, "family", "left_semi")
        .withColumnRenamed("family", "origin")
        .drop("parts")
    )
    largest_nodes = (
        members.groupBy("origin", "node")
        .count()
        .groupBy("origin")
        .agg(*to_aliased_columns(crowd="max((count, node)).node"))
    )
    members = assign(
        members.join(prepare_lookup_table(largest_nodes), "origin"),
        in_crowd="node = crowd",
    )
    members = _group_into_families(members, "origin", "in_crowd")
    subfamilies = build_key_lookup(members.select("origin", "family"))
    pairs = (
        pairs.toDF("origin", "other_origin")
        .join(subfamilies, "origin")
        .join(with_other_prefix(subfamilies), "other_origin")
    )
    return (
        pairs.filter("origin != other_origin OR family <= other_family").select(
            *_PAIR_COLUMNS
        ),
        members,
    )


def _orient_pairs_by_size(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the family pairs that could link different nodes, with the larger family first.

    The side with more bundles becomes `family`, and is flagged `large` if it has more than one. `guest` holds the
    other side's bundle and member counts.
    """
    extent_expr = "(max(parts) AS parts, count(*) AS members, family) AS extent"
    bound_aggs = to_aliased_columns(
        size="min(size)", reach="max(reach)", low="min(node)", high="max(node)"
    )
    family_stats = prepare_lookup_table(
        members.groupBy("family").agg(F.expr(extent_expr), *bound_aggs)
    )
    candidates = (
        pairs.join(family_stats, "family")
        .join(with_other_prefix(family_stats), "other_family")
        .filter(_SIZE_FILTER)
    )
    cross_node = candidates.filter("least(low, other_low) < greatest(high, other_high)")
    oriented = cross_node.select(
        *to_aliased_columns(
            host="greatest(extent, other_extent)", guest="least(extent, other_extent)"
        )
    )
    return materialize(
        oriented.selectExpr(
            "host.family",
            "guest.family AS other_family",
            "host.parts > 1 AS large",
            "guest",
        )
    )


def _find_skewed_families(pairs: DataFrame) -> DataFrame:
    """Return the large families with so many candidates that all-pairs comparison would cost more than indexing."""
    pair_totals = (
        pairs.filter("large")
        .groupBy("family")
        .agg(
            *to_aliased_columns(parts="sum(guest.parts)", members="sum(guest.members)")
        )
    )
    return prepare_lookup_table(
        pair_totals.filter(f"parts > {FEW_BUNDLES} OR members > {FEW_MEMBERS}").select(
            "family"
        )
    )


def _plan_tiles(
    pairs: DataFrame, bundles: DataFrame, other_bundles: DataFrame
) -> DataFrame:
    """Return the bundle pairs (`part`, `other_part`) of each family pair that pass the size filter.

    Bundles are paired by id before their contents are joined in, so a large family's tiles spread across many tasks.
    """
    left, right = (
        df.select("family", "part", "size", "reach") for df in (bundles, other_bundles)
    )
    tiles = pairs.join(left, "family").join(with_other_prefix(right), "other_family")
    return tiles.filter(_SIZE_FILTER).select(*_PAIR_COLUMNS, "part", "other_part")


def _find_components(edges: DataFrame) -> DataFrame:
    """Return the connected `component` of each `node` in the edges."""
    edges = materialize(edges.distinct())
    # Connected components needs fewer passes when each task sees more edges, up to the chunk size a task can hold.
    return prepare_lookup_table(
        connected_components(edges.coalesce(edges.count() // EDGES_PER_CHUNK + 1))
    )


def _contract_nodes(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each row's `node` with its component from `groups`, if it has one."""
    return assign(
        rows.join(groups, "node", "left"), node="coalesce(component, node)"
    ).drop("component")


class JaccardJoin:
    """A self-join that links documents whose `width`-word shingle sets have a Jaccard similarity of at least `percent`.

    Texts are tokenized on ASCII whitespace, and A to Z are lowercased. A text shorter than `width` words is a single
    shingle. A null text, or one without words, has an empty set and is never linked. Texts of any length are compared
    in full, using 64-bit shingle hashes. Rows with a null id are dropped, and duplicate ids keep their maximum text.
    Other columns are ignored, and empty input gives empty results.

    The constructor builds the index and generates candidate pairs; the methods verify them.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        percent: int = MIN_SIMILARITY_PERCENT,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent."
            )
        self._width, self._percent = width, percent
        texts = deduplicate_by_id(docs)
        shingle_fn = partial(shingle_sets, width=width)
        hot_keys = find_frequent_keys(texts, shingle_fn, _HOT_SHINGLE)
        signatures = _assign_set_ids(texts, width, hot_keys)
        self._membership = signatures.selectExpr(
            "doc_id", "size AS n_shingles", "set_id"
        )

        num_buckets = bucket_count(texts, signatures.agg(F.sum("size")).first()[0] or 0)
        duplicate_ids = build_key_lookup(
            signatures.filter("doc_id != set_id").select("doc_id")
        )
        shared_keys = find_shared_keys(
            texts.join(duplicate_ids, "doc_id", "left_anti"),
            shingle_fn,
            hot_keys,
            num_buckets,
        )
        sets = _filter_candidate_sets(signatures, shared_keys, percent)
        candidate_texts = texts.toDF("set_id", "text").join(
            build_key_lookup(sets.select("set_id")), "set_id", "left_semi"
        )
        self._texts = stored(candidate_texts, "texts")
        self._sizes = sets.select("set_id", "size", "reach")

        self._members = self._form_families(_proposed_pivots(sets, percent))
        index_input = sets.join(self._texts, "set_id").join(
            self._members.select("set_id", "family"), "set_id", "left"
        )
        index_input = index_input.selectExpr(
            "coalesce(family, set_id) AS family", "text", "shared"
        )
        self._candidates = materialize(
            find_candidate_family_pairs(
                index_input, hot_keys, num_buckets, width, percent
            )
        )

    def _form_families(self, pivot_assignments: DataFrame) -> DataFrame:
        """Group each pivot's sets into families by `kind`: those `linked` with it (itself included) and near misses.

        Near misses that could only be linked with a smaller set are `apart`: no two of them are linked. The rest are
        `loose`.
        """
        text_pairs = pivot_assignments.join(self._texts, "set_id").join(
            self._texts.toDF("pivot_id", "pivot"), "pivot_id"
        )
        members = text_pairs.mapInArrow(
            partial(differences, self._width, self._percent), DIFFERENCE_SCHEMA
        )
        kind_expr = "CASE WHEN linked THEN 'linked' WHEN reach < size THEN 'apart' ELSE 'loose' END"
        members = materialize(
            assign(
                members.join(self._sizes, "set_id").filter("size(changed) < size"),
                kind=kind_expr,
            )
        )
        return assign(
            _group_into_families(members, "pivot_id", "kind"),
            node="if(linked, family, set_id)",
        )

    def _pairs(self, *kinds: str) -> DataFrame:
        """Return the candidate family pairs, plus a self-pair for each family of the given kinds."""
        self_pairs = self._members.filter(F.col("kind").isin(*kinds)).selectExpr(
            "family", "family AS other_family"
        )
        return self._candidates.union(self_pairs.distinct())

    def _everyone(self, pairs: DataFrame) -> DataFrame:
        """Return all family members, plus each unassigned set in `pairs` as the pivot of a singleton family."""
        paired_ids = pairs.selectExpr(
            "explode(array(family, other_family)) AS set_id"
        ).distinct()
        unassigned = paired_ids.join(self._members, "set_id", "left_anti").join(
            self._sizes, "set_id"
        )
        id_exprs = dict.fromkeys(["family", "pivot_id", "node"], "set_id")
        singletons = assign(
            unassigned,
            **id_exprs,
            linked="true",
            part="0L",
            parts="1L",
            changed="CAST(array() AS array<bigint>)",
        )
        return stored(self._members.drop("kind").unionByName(singletons), "members")

    def _bundles(self, members: DataFrame) -> DataFrame:
        """Aggregate members, identified by `node`, into bundles with their minimum `size` and maximum `reach`."""
        bundle_aggs = to_aliased_columns(
            size="min(size)",
            reach="max(reach)",
            members="collect_list((node, changed))",
        )
        bundles = members.groupBy("family", "part", "pivot_id", "linked").agg(
            *bundle_aggs
        )
        return stored(
            bundles.join(self._texts.toDF("pivot_id", "pivot"), "pivot_id").drop(
                "pivot_id"
            ),
            "bundles",
        )

    def _compare(
        self,
        tiles: DataFrame,
        bundles: DataFrame,
        extract_fn: Callable,
        names: Sequence[str],
    ) -> DataFrame:
        """Compare the two bundles of each tile and return the columns `names` produced by `extract_fn`."""
        bundle_data = bundles.select("family", "part", "pivot", "members")
        tile_data = tiles.join(bundle_data, ["family", "part"]).join(
            with_other_prefix(bundle_data), ["other_family", "other_part"]
        )
        compare = partial(
            compare_bundles, self._width, self._percent, extract_fn, names
        )
        return assign(tile_data, same="family = other_family").mapInArrow(
            compare, bigint_schema(names)
        )

    def _shortlists(self, pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Build the `shortlists` of each large `family` (the `host`) over its own and its paired families' members.

        A member's diff against the host's pivot is derived from its own diff and the diff between the two pivots.
        """
        pivots = (
            members.select("family", "pivot_id")
            .distinct()
            .join(self._texts.toDF("pivot_id", "text"), "pivot_id")
        )
        pivot_pairs = pairs.selectExpr(
            "family AS pivot_id", "explode(array(family, other_family)) AS set_id"
        ).distinct()
        pivot_pairs = pivot_pairs.join(
            pivots.selectExpr("family AS set_id", "text"), "set_id"
        )
        pivot_pairs = pivot_pairs.join(
            pivots.selectExpr("family AS pivot_id", "text AS pivot"), "pivot_id"
        )
        pivot_diffs = pivot_pairs.mapInArrow(
            partial(differences, self._width, self._percent), DIFFERENCE_SCHEMA
        )
        member_diffs = members.join(
            pivot_diffs.selectExpr(
                "set_id AS family", "pivot_id AS host", "changed AS shift"
            ),
            "family",
        )
        changed_expr = (
            "array_except(changed, shift) || array_except(shift, changed) AS changed"
        )
        return shortlists(
            stored(
                member_diffs.selectExpr("host", "set_id", "node", "size", changed_expr),
                "guests",
            ),
            self._percent,
        )

    def _contractions(self) -> Iterator[DataFrame]:
        """Yield successive node-to-component mappings that together connect the same sets as the full set of links.

        Initially, each `linked` family is one node, as is every other set. Comparing the first bundles resolves the
        small families and merges the densely linked parts of the large ones. If many comparisons remain, they use the
        diff index, whose long lists are in turn contracted using their first lanes before the rest are compared.
        """
        members = self._everyone(self._pairs("loose"))
        pairs = _orient_pairs_by_size(self._pairs("loose"), members)
        bundles = self._bundles(members)
        tiles = _plan_tiles(
            pairs, bundles.filter("part = 0"), bundles.filter("part = 0 OR NOT linked")
        )
        yield (
            components := _find_components(
                self._compare(tiles, bundles, spanning_edges, EDGE_COLUMNS)
            )
        )

        if (large_pairs := pairs.filter("large").select(*_PAIR_COLUMNS)).isEmpty():
            return
        large_pairs, members = _split_families(
            large_pairs, _contract_nodes(members, components)
        )
        if (remaining_pairs := _orient_pairs_by_size(large_pairs, members)).isEmpty():
            return
        skewed_families = _find_skewed_families(remaining_pairs)
        bundles = self._bundles(members)
        tiles = _plan_tiles(
            remaining_pairs.join(skewed_families, "family", "left_anti"),
            bundles,
            bundles,
        )
        edges = self._compare(tiles, bundles, spanning_edges, EDGE_COLUMNS)
        if skewed_families.isEmpty():
            yield _find_components(edges)
            return
        candidate_lists = self._shortlists(
            remaining_pairs.join(skewed_families, "family", "left_semi"), members
        )
        edges = edges.union(
            compare_lists(
                candidate_lists,
                self._percent,
                spanning_edges,
                EDGE_COLUMNS,
                first_lanes_only=True,
            )
        )
        yield (components := _find_components(edges))
        if not (
            long_lists := materialize(
                _contract_nodes(filter_long_lists(candidate_lists), components)
            )
        ).isEmpty():
            yield _find_components(
                compare_lists(long_lists, self._percent, spanning_edges, EDGE_COLUMNS)
            )

    def membership(self) -> DataFrame:
        """Return each `doc_id` with its `n_shingles` and `set_id`, the minimum id among documents with the same set."""
        return self._membership

    def links(self) -> DataFrame:
        """Return all links (`set_id` < `other_set_id`) with intersection (`n_shared`) and union (`n_either`) sizes.

        The output is quadratic in the size of a near-duplicate cluster, unlike that of `components`.
        """
        candidates = self._pairs("linked", "loose")
        members = assign(self._everyone(candidates), node="set_id")
        pairs = _orient_pairs_by_size(candidates, members)
        bundles = self._bundles(members.filter("parts = 1"))
        links = self._compare(
            _plan_tiles(pairs, bundles, bundles), bundles, every_link, LINK_COLUMNS
        )
        if (large_pairs := pairs.filter("large")).isEmpty():
            return links
        return links.union(
            compare_lists(
                self._shortlists(large_pairs, members),
                self._percent,
                every_link,
                LINK_COLUMNS,
            )
        ).distinct()

    def link_counts(self) -> DataFrame:
        """Return each `doc_id` with `n_links`, the number of other documents linked with it, exact duplicates included."""
        doc_counts = prepare_for_skew_join(
            self._membership.groupBy("set_id").agg(F.count("*").alias("n"))
        )
        both_directions = "inline(array(struct(set_id AS own, other_set_id AS set_id), struct(other_set_id AS own, set_id)))"
        neighbors = (
            self.links()
            .selectExpr(both_directions)
            .join(doc_counts, "set_id")
            .selectExpr("own AS set_id", "n")
        )
        totals = (
            neighbors.union(doc_counts.selectExpr("set_id", "n - 1"))
            .groupBy("set_id")
            .agg(*to_aliased_columns(n_links="sum(n)"))
        )
        return self._membership.join(prepare_for_skew_join(totals), "set_id").select(
            "doc_id", "n_links"
        )

    def components(self) -> DataFrame:
        """Return each `doc_id` with its `n_shingles` and `component_id`, the minimum id in its connected component.

        Sets linked with the same pivot are already connected through it, so they are never compared with each other.
        """
        doc_nodes = self._membership.join(
            self._members.select("set_id", "node"), "set_id", "left"
        )
        doc_nodes = reduce(
            _contract_nodes,
            self._contractions(),
            assign(doc_nodes, node="coalesce(node, set_id)"),
        )
        doc_nodes = materialize(
            doc_nodes.selectExpr("doc_id", "n_shingles", "node AS component")
        )
        component_ids = doc_nodes.groupBy("component").agg(
            *to_aliased_columns(component_id="min(doc_id)")
        )
        return doc_nodes.join(prepare_for_skew_join(component_ids), "component").select(
            "doc_id", "n_shingles", "component_id"
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep only the document with the minimum id in each near-duplicate cluster, preserving all columns.

    Rows with a null id or no words are never linked and are kept. Rows that share an id are kept or dropped together.
    """
    duplicate_ids = (
        JaccardJoin(docs, width, percent)
        .components()
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        build_key_lookup(duplicate_ids).alias("later"),
        docs["doc_id"] == F.col("later.doc_id"),
        "left_anti",
    )
