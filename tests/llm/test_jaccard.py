"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from marketbook.llm import (
    jaccard,
    jaccard_differences,
    jaccard_index,
    occurrences,
    queries,
)
from marketbook.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_id_text_pairs,
    generate_text,
    replace_words,
)


def shingles(text: str, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return frozenset(
        b" ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_near_duplicates(
    texts: dict[int, str], width: int = 5, percent: int = 75
) -> tuple[dict, set]:
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    links, components = {}, {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if intersection_size and 100 * intersection_size >= percent * union_size:
            links[left, right] = (intersection_size, union_size)
            if right not in components[left]:
                merged = components[left] | components[right]
                components |= dict.fromkeys(merged, merged)
    return links, {
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    }


def make_near_duplicate_texts() -> dict[int, str]:
    """Build near-duplicates on both sides of the threshold, a transitive chain, a shared passage and very short texts."""
    texts = [
        replace_words(generate_text(seed % 3, 110), seed % 7, seed)
        for seed in range(150)
    ]
    texts += [
        " ".join(generate_text(9, 400).split()[start : start + 60])
        for start in range(0, 300, 4)
    ]
    texts += [
        f"{generate_text(10, 50)} {generate_text(100 + seed, seed % 25)}"
        for seed in range(60)
    ]
    texts += [
        "",
        " ",
        "one",
        "ONE\n",
        "one two",
        "É",
        "é",
        "a b c d e f g",
        "a b c d e f g h",
        "a a a a a a",
        "a " * 9,
    ]
    return {(i * 37) % 1009 - 200: text for i, text in enumerate(texts)}


@pytest.mark.parametrize(("width", "percent", "split"), [(5, 75, False), (2, 86, True)])
def test_links_and_components_match_brute_force(
    spark, monkeypatch, width, percent, split
):
    if split:
        monkeypatch.setattr(jaccard_differences, "SHINGLES_PER_BUNDLE", 2000)
        monkeypatch.setattr(jaccard, "FEW_MEMBERS", 15)
        monkeypatch.setattr(jaccard, "_HOT_SHINGLE", 40)
        monkeypatch.setattr(occurrences, "_KEYS_PER_BUCKET", 500)
        monkeypatch.setattr(jaccard_index, "POSTINGS_PER_LIST", 5)
    texts = make_near_duplicate_texts()
    links, components = brute_force_near_duplicates(texts, width, percent)
    join = JaccardJoin(make_documents_df(spark, texts.items()), width, percent)

    assert sorted(map(tuple, join.components().collect())) == sorted(components)
    set_ids = {row.set_id for row in join.membership().collect()}
    expected = sorted(
        (*pair, *sizes) for pair, sizes in links.items() if set_ids.issuperset(pair)
    )
    assert (
        len(expected) > 500 and sorted(map(tuple, join.links().collect())) == expected
    )
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    assert dict(join.link_counts().collect()) == {
        doc_id: degrees[doc_id] for doc_id in texts
    }


def test_sample_components_match_brute_force(spark, sample_dir, sample_texts):
    assert sorted(
        map(tuple, queries.jaccard_join(spark, sample_dir).collect())
    ) == sorted(brute_force_near_duplicates(sample_texts)[1])


@pytest.mark.parametrize(
    ("changes", "few"),
    [(2, 4096), (5, 4096), (5, 9)],
    ids=["linked", "few linked", "indexed"],
)
def test_large_near_duplicate_cluster_yields_fewer_candidates_than_documents(
    spark, monkeypatch, changes, few
):
    monkeypatch.setattr(jaccard, "FEW_MEMBERS", few)
    texts = {
        seed: replace_words(generate_text(1, 200), changes, seed) for seed in range(700)
    }
    join = JaccardJoin(make_documents_df(spark, texts.items()))
    assert join._candidates.count() < len(texts)
    assert sorted(map(tuple, join.components().collect())) == sorted(
        brute_force_near_duplicates(texts)[1]
    )


@pytest.fixture
def tile_counts(monkeypatch) -> list[int]:
    """Record the number of tiles in each comparison round, using bundles of about eight sets."""
    counts = []
    original_compare = JaccardJoin._compare

    def compare_spy(join, tiles, *args):
        counts.append(tiles.count())
        return original_compare(join, tiles, *args)

    monkeypatch.setattr(JaccardJoin, "_compare", compare_spy)
    monkeypatch.setattr(jaccard_differences, "SHINGLES_PER_BUNDLE", 2048)
    return counts


@pytest.fixture
def pair_counts(monkeypatch) -> list[int]:
    """Record the number of set pairs in each comparison round of the difference index."""
    counts = []
    original_lane_pairs = jaccard_differences.lane_pairs

    def lane_pairs_spy(*args):
        tiles = original_lane_pairs(*args)
        counts.append(tiles.selectExpr("coalesce(sum(n * other_n), 0)").first()[0])
        return tiles

    monkeypatch.setattr(jaccard_differences, "lane_pairs", lane_pairs_spy)
    return counts


def test_template_pages_are_compared_only_when_enough_fields_match(spark, pair_counts):
    rng = random.Random(1)
    template = generate_text(1, 200).split()
    pages = [
        [f"field{field}value{rng.randrange(200)}" for field in range(8)]
        for _ in range(6000)
    ]
    texts = [
        " ".join(
            page[i // 25] if i % 25 == 12 else word for i, word in enumerate(template)
        )
        for page in pages
    ]

    # Of 196 shingles, 156 come from the template and five from each field, so a link requires three matching fields.
    components = [{doc_id} for doc_id in range(len(pages))]
    first_doc_by_fields = {}
    for doc_id, page in enumerate(pages):
        for fields in combinations(page, 3):
            for member in (
                merged := components[doc_id]
                | components[first_doc_by_fields.setdefault(fields, doc_id)]
            ):
                components[member] = merged
    rows = (
        JaccardJoin(make_documents_df(spark, enumerate(texts))).components().collect()
    )
    assert (
        [row.component_id for row in sorted(rows)]
        == list(map(min, components))
        != list(range(len(pages)))
    )
    assert 0 < sum(pair_counts) < 5 * len(pages)


def test_splitting_hot_posting_list_bounds_size_and_preserves_candidate_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_index, "POSTINGS_PER_LIST", 40)
    postings = spark.sql(
        "SELECT 7L AS shingle, 400 AS n, id AS family, 9 AS size, 8 + id % 2 AS reach FROM range(400)"
    )
    posting_lists = (
        jaccard_index.split_posting_lists(postings)
        .groupBy("list_id")
        .agg({"family": "collect_list"})
        .collect()
    )
    candidate_pairs = {
        pair
        for _, families in posting_lists
        for pair in combinations(sorted(families), 2)
    }
    assert max(len(families) for _, families in posting_lists) < 120
    assert candidate_pairs >= {
        (left, right)
        for left, right in combinations(range(400), 2)
        if left % 2 or right % 2
    }


def test_template_pages_with_too_much_unique_text_are_not_compared(
    spark, tile_counts, pair_counts
):
    texts = {
        seed: f"{generate_text(1, 170)} {generate_text(100 + seed, 30 + seed % 9)}"
        for seed in range(300)
    }
    components = JaccardJoin(make_documents_df(spark, texts.items())).components()
    assert sorted(map(tuple, components.collect())) == sorted(
        brute_force_near_duplicates(texts)[1]
    )
    assert sum(tile_counts) == sum(pair_counts) == 0


def test_single_link_merges_two_near_duplicate_families(
    spark, monkeypatch, tile_counts, pair_counts
):
    def assign_two_pivots(sets, _):
        return sets.selectExpr("set_id", "set_id % 2 AS pivot_id")

    monkeypatch.setattr(jaccard, "_proposed_pivots", assign_two_pivots)
    texts = {seed: f"{generate_text(1, 200)} page{seed}" for seed in range(300)}
    assert {
        row.component_id
        for row in JaccardJoin(make_documents_df(spark, texts.items()))
        .components()
        .collect()
    } == {0}
    assert (tile_counts, pair_counts) == ([1], [])


def test_keeps_edge_case_rows_and_drops_their_duplicates(spark):
    duplicates = [
        (20, replace_words(LONG_TEXT, 500, 1)),
        (21, generate_text(5, 40)),
        (21, generate_text(5, 40)),
    ]
    assert collect_id_text_pairs(
        drop_near_duplicates(make_documents_df(spark, EDGE_CASE_ROWS + duplicates))
    ) == sorted(EDGE_CASE_ROWS, key=repr)


def test_empty_input_returns_no_rows(no_docs):
    assert collect_id_text_pairs(drop_near_duplicates(no_docs)) == []
