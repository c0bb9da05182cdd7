"""An index on how the members of a large family differ from its pivot, used to avoid an all-pairs comparison.

Let `D` and `E` be the symmetric differences of two sets with one pivot. The sets' overlap is the pivot's size, minus
the shingles each removes, plus `|D & E|`. So they are linked if and only if `|D & E|` is at least the sum of two
per-set thresholds, their `need` values.

Each member's differences are scanned in a common order, rarest first. Each skipped difference lowers its `reach`: the
maximum `need` that a match may still have. The member is indexed under every difference that could be the first it
shares with a match. Each posting list is then split recursively by the next shared difference, as long as that reduces
the cost. For example, pages of one template that need three equal fields become candidates only if three fields are
equal. No linked pair is ever lost.

Members that share a `node` are already known to be connected, so their pairs are ignored. A list that does not benefit
from splitting is compared in full, in tiles of bounded size.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.llm.corpus import stored
from marketbook.llm.jaccard_answers import (
    with_other_prefix,
    compare_lanes,
    bigint_schema,
)
from marketbook.operators.joins import prepare_lookup_table, prepare_for_skew_join
from marketbook.operators.ordered import PRECEDING_ROWS_FRAME, over
from marketbook.sources.scratch import materialize

MAX_SPLITS = 8

# Target number of changed shingles per bundle or shard. Each member counts as at least 256 shingles.
SHINGLES_PER_BUNDLE = 1 << 16

# Approximate cost of one list entry, measured in pair comparisons.
_PAIRS_PER_ENTRY = 8
_SHORT_LIST_SIZE = 32
_MEMBER_COLUMNS = ["host", "set_id"]
_ENTRY_COLUMNS = [*_MEMBER_COLUMNS, "node", "need"]


def required_bundle_count() -> str:
    """Return a SQL aggregate for the number of bundles a group needs, based on the sizes of its `changed` arrays."""
    return f"sum(greatest(size(changed), 256)) DIV {SHINGLES_PER_BUNDLE} + 1"


def _overlap_weight(percent: int) -> int:
    """Return the weight of one shared difference, scaled so that `need` values are integers."""
    return 2 * (100 + percent)


def _build_entries(members: DataFrame, percent: int) -> DataFrame:
    """Build one entry per member on its host's list, with its `need`, its `reach` and all its phrases in `rest`.

    Changing a word changes several shingles, and matching on more than one of them adds no selectivity. So shingles
    that occur in about the same members, estimated by two min-hashes, are grouped into one `phrase`. Any grouping would
    be correct. `start` counts the shingles before a phrase. A trailing null phrase represents no further match.
    """
    exploded = members.selectExpr(
        *_MEMBER_COLUMNS, "node", "explode(changed) AS shingle"
    )
    shingle_aggs = to_aliased_columns(
        useful="min(node) != max(node)",
        octave="floor(log2(count(*)))",
        phrase="xxhash64(min(xxhash64(set_id)), max(xxhash64(set_id)))",
    )
    shingles = exploded.groupBy("host", "shingle").agg(*shingle_aggs).filter("useful")
    with_phrases = exploded.join(
        prepare_for_skew_join(shingles), ["host", "shingle"]
    ).repartition("set_id")
    phrases = with_phrases.groupBy(*_MEMBER_COLUMNS, "octave", "phrase").count()
    with_offsets = assign(
        phrases,
        start=f"coalesce(sum(count) {over(_MEMBER_COLUMNS, ['octave', 'phrase'], PRECEDING_ROWS_FRAME)}, 0)",
    )
    member_phrases = with_offsets.groupBy(*_MEMBER_COLUMNS).agg(
        *to_aliased_columns(
            total="sum(count)", rest="sort_array(collect_list((start, phrase)))"
        )
    )

    need_expr = (
        f"{2 * percent:d} * size - {100 + percent:d} * (size - size(changed)) AS need"
    )
    entries = (
        members.selectExpr(*_MEMBER_COLUMNS, "node", need_expr)
        .join(member_phrases, _MEMBER_COLUMNS, "left")
        .fillna({"total": 0})
    )
    rest_expr = "array_append(coalesce(rest, array()), (total AS start, bigint(NULL) AS phrase)) AS rest"
    return entries.selectExpr(
        "host AS list_id",
        *_ENTRY_COLUMNS,
        f"{_overlap_weight(percent)} * total - need AS reach",
        rest_expr,
    )


def _estimate_workloads(entries: DataFrame, *carried: str) -> DataFrame:
    """Return the lists with pairs to compare, with their estimated cost (`work`) and their probers' `least_need`.

    A prober is a member with `reach >= need`. In a linked pair, the member with the lower `need` is always a prober.
    """
    node_aggs = to_aliased_columns(
        n="count(*)",
        probers="count_if(reach >= need)",
        need="min(need) FILTER (WHERE reach >= need)",
    )
    pair_count_expr = (
        "sum(probers) * (sum(n) - sum(probers) / 2) - sum(probers * (n - probers / 2))"
    )
    list_aggs = to_aliased_columns(
        n="sum(n)",
        nodes="count(*)",
        least_need="min(need)",
        work=f"{pair_count_expr} + {_PAIRS_PER_ENTRY} * sum(n)",
    )
    workloads = (
        entries.groupBy("list_id", *carried, "node")
        .agg(*node_aggs)
        .groupBy("list_id", *carried)
        .agg(*list_aggs)
    )
    return workloads.filter("nodes > 1 AND least_need IS NOT NULL").drop("nodes")


def _postings(entries: DataFrame, percent: int) -> DataFrame:
    """Explode each entry into one posting per phrase that could match next, each on a sublist of its `parent`."""
    exploded = entries.selectExpr("*", "posexplode(rest) AS (place, next)")
    return exploded.selectExpr(
        "(list_id AS list_id, n AS n, work AS work) AS parent",
        "next.phrase IS NULL AS ended",
        "xxhash64(list_id, next.phrase) AS list_id",
        *_ENTRY_COLUMNS,
        f"reach - {_overlap_weight(percent)} * (next.start - rest[0].start) AS reach",
        "least_need",
        "place",
        "rest",
    ).filter("reach >= least_need")


def _find_unsplittable_lists(sublists: DataFrame) -> DataFrame:
    """Find the parent lists for which splitting would not halve the cost.

    A long list is still split if nearly all of it goes into one sublist, since the next phrase may divide it.
    """
    split_costs = sublists.groupBy("parent").agg(
        *to_aliased_columns(left="sum(work)", largest="max(if(ended, 0, work))")
    )
    should_split = f"2 * left <= parent.work OR parent.n > {_SHORT_LIST_SIZE} AND 8 * (left - largest) <= parent.work"
    return prepare_lookup_table(
        split_costs.filter(f"NOT ({should_split})").selectExpr(
            "parent.list_id AS whole"
        )
    )


def shortlists(members: DataFrame, percent: int) -> DataFrame:
    """Build candidate lists so that any two linked members with the same host and different nodes share a `list_id`.

    `members` has the columns `host`, `set_id`, `node`, `size` and `changed` (the shingles that differ from the host's
    pivot). Each output entry also has its `need` and `reach`.
    """
    entries = materialize(_build_entries(members, percent))
    finished = []
    workloads = _estimate_workloads(entries)
    for depth in range(MAX_SPLITS + 1):
        entries = materialize(entries.join(prepare_lookup_table(workloads), "list_id"))
        if depth == MAX_SPLITS or entries.isEmpty():
            break
        postings = _postings(entries, percent)
        sublists = materialize(_estimate_workloads(postings, "parent", "ended"))
        unsplittable = _find_unsplittable_lists(sublists)
        finished.append(
            entries.join(unsplittable, F.expr("list_id = whole"), "left_semi")
        )
        workloads = sublists.join(
            unsplittable, F.expr("parent.list_id = whole"), "left_anti"
        ).drop("parent", "ended")
        rest_expr = "slice(rest, least(place + 2, size(rest)), size(rest)) AS rest"
        entries = postings.selectExpr("list_id", *_ENTRY_COLUMNS, "reach", rest_expr)

    # Members that share many phrases co-occur on many lists, so deduplicate lists with identical members.
    entries = materialize(reduce(DataFrame.unionByName, finished, entries).drop("rest"))
    fingerprints = entries.groupBy("list_id").agg(
        *to_aliased_columns(name="bit_xor(xxhash64(host, set_id))")
    )
    merged = (
        entries.join(prepare_for_skew_join(fingerprints), "list_id")
        .groupBy("name", *_ENTRY_COLUMNS)
        .agg(*to_aliased_columns(reach="max(reach)"))
    )
    return stored(
        merged.withColumnRenamed("name", "list_id").join(
            members.drop("node"), _MEMBER_COLUMNS
        ),
        "shortlists",
    )


def filter_long_lists(entries: DataFrame) -> DataFrame:
    """Keep the entries of the `shortlists` that need more than one shard."""
    shard_counts = entries.groupBy("list_id").agg(
        *to_aliased_columns(lanes=required_bundle_count())
    )
    return entries.join(
        prepare_for_skew_join(shard_counts.filter("lanes > 1")), "list_id", "left_semi"
    )


def _shard_lists(entries: DataFrame) -> DataFrame:
    """Split the lists into shards, numbered by `lane`. Members whose `kind` bitmasks overlap need no comparison.

    The first bit marks non-probers, and the second marks members of the list's largest node.
    """
    node_counts = entries.groupBy("list_id", "node").count()
    largest_nodes = node_counts.groupBy("list_id").agg(
        *to_aliased_columns(crowd="max((count, node)).node", n="sum(count)")
    )
    kind_expr = (
        f"if(n > {_SHORT_LIST_SIZE}, int(reach < need) + 2 * int(node = crowd), 0)"
    )
    entries = assign(
        entries.join(prepare_for_skew_join(largest_nodes), "list_id"), kind=kind_expr
    )
    shard_counts = entries.groupBy("list_id", "kind").agg(
        *to_aliased_columns(lanes=required_bundle_count())
    )
    sharded = assign(
        entries.join(prepare_for_skew_join(shard_counts), ["list_id", "kind"]),
        lane="pmod(xxhash64(set_id, list_id), lanes)",
    )
    shard_aggs = to_aliased_columns(
        n="count(*)",
        need="min(need)",
        reach="max(reach)",
        members="collect_list((node, size, changed))",
    )
    return stored(sharded.groupBy("list_id", "kind", "lane").agg(*shard_aggs), "lanes")


def lane_pairs(lanes: DataFrame, first_lanes_only: bool) -> DataFrame:
    """Return the shard pairs within each list that could contain a link. Joins metadata only, without `members`."""
    other_kind_expr = "explode(filter(sequence(kind, 3), other -> other & kind = 0))"
    left = assign(
        lanes.drop("members"), other_list_id="list_id", other_kind=other_kind_expr
    )
    left = left.filter("lane = 0") if first_lanes_only else left
    pairs = left.join(
        with_other_prefix(lanes.drop("members")), ["other_list_id", "other_kind"]
    )
    return pairs.filter(
        "(kind < other_kind OR lane <= other_lane) AND need <= other_reach AND other_need <= reach"
    )


def compare_lists(
    entries: DataFrame,
    percent: int,
    read: Callable,
    names: Sequence[str],
    first_lanes_only: bool = False,
) -> DataFrame:
    """Compare the `shortlists` in tiles and extract the columns `names` with `read`, identifying members by `node`.

    With `first_lanes_only`, the cost is linear, and only the lists selected by `filter_long_lists` are left incomplete.
    """
    shards = _shard_lists(entries)
    join_keys = ["list_id", "kind", "lane"]
    shard_members = shards.select(*join_keys, "members")
    tiles = lane_pairs(shards, first_lanes_only).join(shard_members, join_keys)
    tiles = tiles.join(
        with_other_prefix(shard_members), [f"other_{name}" for name in join_keys]
    )
    tiles = tiles.selectExpr(
        "members", "other_members", "kind = other_kind AND lane = other_lane AS same"
    )
    return tiles.mapInArrow(
        partial(compare_lanes, percent, read, names), bigint_schema(names)
    )
