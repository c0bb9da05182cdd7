"""Test ranked search against a brute-force reference that scores every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketbook.llm import queries, search
from marketbook.llm.arrays import counts_to_bounds
from marketbook.llm.search import ranked_search
from marketbook.llm.term_tree import TopKResults, QueryBatch, TermTree
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    get_texts_by_id,
    make_documents_df,
    generate_text,
)


def terms(text: str) -> Counter:
    return Counter(
        re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower())
    )


def brute_force_search(
    texts: dict[int, str], items: dict[int, str], k: int = 10
) -> list[tuple]:
    term_freqs = {
        doc_id: counts for doc_id, text in texts.items() if (counts := terms(text))
    }
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)
    total_terms = sum(counts.total() for counts in term_freqs.values())
    length_norms = {
        doc_id: 25 + 75 * counts.total() * len(term_freqs) // total_terms
        for doc_id, counts in term_freqs.items()
    }

    def score_document(doc_id: int, query_terms: Counter) -> int:
        return sum(
            query_freq
            * math.floor(
                1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freq // (1000 * term_freq + 8 * length_norms[doc_id]))
            for term, query_freq in query_terms.items()
            if (term_freq := term_freqs[doc_id][term])
        )

    result = []
    for item_id, query_terms in sorted(
        (item_id, terms(text)) for item_id, text in items.items()
    ):
        top_k = sorted(
            (-score_document(doc_id, query_terms), doc_id) for doc_id in term_freqs
        )[:k]
        result += [
            (item_id, rank, doc_id, -negated_score)
            for rank, (negated_score, doc_id) in enumerate(top_k, 1)
            if negated_score
        ]
    return result


def found(spark, docs, items, k: int = 10) -> list[tuple]:
    items_df = make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    return sorted(
        map(tuple, ranked_search(make_documents_df(spark, docs), items_df, k).collect())
    )


def make_term_tree(paths: list[list[int]], vocabulary: int) -> TermTree:
    term_ids = np.concatenate(paths)
    bounds = counts_to_bounds(list(map(len, paths)))
    return TermTree(
        np.arange(len(paths)),
        np.full(len(paths), 100),
        term_ids,
        np.ones_like(term_ids),
        bounds,
        vocabulary,
    )


def test_documents_with_the_same_frequent_terms_share_a_subtree():
    tree = make_term_tree([[0, 1, 2], [3], [1, 0, 3], [0, 2]], vocabulary=4)
    assert tree.n_children.tolist() == [2, 2, 0, 2, 0, 0, 0]
    assert tree.least_id.tolist() == [0, 0, 1, 0, 3, 0, 2]
    assert tree.most_counts[[2, 3, 4]].tolist() == [
        [0, 0, 0, 1],
        [1, 1, 1, 1],
        [1, 0, 1, 0],
    ]


@pytest.mark.parametrize(
    ("paths", "winners"),
    [
        ([[0, 1 + doc % 50] for doc in range(2000)], [6, 56, 106]),
        ([[0, 7]] * 2000, [0, 1, 2]),
    ],
    ids=["rare term", "copies"],
)
def test_score_bounds_prune_most_of_the_tree(paths, winners):
    top_k = TopKResults(1, 3)
    search_cost = make_term_tree(paths, 51).search(
        QueryBatch(np.array([0, 7]), np.array([1, 900]), np.array([0, 2])), top_k
    )
    assert top_k.doc_ids.tolist() == [winners] and search_cost < len(paths) / 20


@pytest.mark.parametrize(
    ("block_bytes", "tree_size", "k"), [(1 << 19, 4096, 10), (4000, 7, 3)]
)
def test_ranking_with_ties_and_skewed_terms_matches_brute_force(
    spark, monkeypatch, block_bytes, tree_size, k
):
    monkeypatch.setattr(search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(search, "DOCUMENTS_PER_TREE", tree_size)
    rng = random.Random(k)
    words = [
        "The",
        "the",
        "É",
        "é",
        "a_b",
        "x1",
        "1,5",
        "😀",
        *generate_text(1, 60).split(),
    ]

    def generate_zipf_text(word_limit: int) -> str:
        return " ".join(
            rng.choices(
                words, 1 / np.arange(1, len(words) + 1), k=rng.randrange(word_limit)
            )
        )

    texts = (
        [generate_zipf_text(40) for _ in range(400)]
        + [generate_zipf_text(20)] * 100
        + ["the " * 70_000]
    )
    texts = dict(zip(rng.sample(range(-900, 900), len(texts)), texts))
    items = dict(
        enumerate(
            [generate_zipf_text(12) for _ in range(30)] + ["unheard", "the the THE"]
        )
    )
    assert found(spark, texts.items(), items.items(), k) == brute_force_search(
        texts, items, k
    )


def test_sample_ranking_matches_brute_force(spark, sample_dir, sample_texts):
    items = {
        row["item_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    }
    result_df = queries.lexical_search(spark, sample_dir)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, result_df.collect())) == brute_force_search(
        sample_texts, items
    )


def test_edge_case_documents_and_queries_match_brute_force(spark):
    items = [*EDGE_CASE_ROWS, (30, LONG_TEXT[-40:]), (31, "?!")]
    assert (
        found(spark, EDGE_CASE_ROWS, items)
        == brute_force_search(get_texts_by_id(EDGE_CASE_ROWS), get_texts_by_id(items))
        != []
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")], [(1, None)])]
)
def test_empty_corpus_or_queries_return_no_rows(spark, docs, items):
    assert found(spark, docs, items) == []
