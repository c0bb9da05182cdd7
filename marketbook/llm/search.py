"""Ranked lexical search: retrieve the top-k documents for each query item using integer BM25 scoring.

The corpus is converted to term vectors restricted to the query vocabulary, which provide exact corpus statistics. Each
task then loads its vectors into size-bounded FP-trees (`term_tree`) and searches them sequentially, pruning against its
running top-k results. Only counts and per-task top-k results are shuffled, so frequent terms and large groups of
duplicates do not create hot keys.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.functions.sql import assign
from marketbook.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    to_list_array,
    bounds_to_row_indices,
    slice_batches,
    to_utf8_bytes,
)
from marketbook.llm.corpus import create_literal_df, deduplicate_by_id, stored
from marketbook.llm.term_tree import TopKResults, QueryBatch, TermTree
from marketbook.operators.ordered import top_k_per_key, with_running_total

# Query items are processed in blocks of roughly this many bytes of text to bound their memory use per task.
BLOCK_BYTES = 1 << 19
DOCUMENTS_PER_TREE = 4096

_MIN_ITEM_BYTES = 256
_COUNTS_PER_TREE = 1 << 23
_TERM_VECTOR_SCHEMA = (
    "doc_id bigint, length bigint, terms array<int>, counts array<int>"
)
_TOP_K_SCHEMA = "item_id bigint, doc_id bigint, score bigint"

# Lookup table that maps term bytes to their lowercase form and separator bytes to 0.
_TERM_BYTES = np.array(
    [byte * (byte > 127 or chr(byte).isalnum()) for byte in bytes(range(256)).lower()],
    np.uint8,
)


def extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return terms and per-text bounds. Terms are runs of alphanumeric or non-ASCII characters, with A-Z lowercased."""
    data, bounds = to_utf8_bytes(texts)
    normalized = _TERM_BYTES.take(data)
    in_term = np.concatenate([[False], normalized > 0, [False]])
    continues_term = in_term[:-1] & in_term[1:]
    continues_term[bounds] = False
    starts = np.flatnonzero(in_term[1:] & ~continues_term)
    ends = np.flatnonzero(in_term[:-1] & ~continues_term)
    return to_binary_array(
        normalized[in_term[1:-1]], counts_to_bounds(ends - starts)
    ), np.searchsorted(starts, bounds)


def _count_vocabulary_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's total term count (`length`), vocabulary indices (`terms`) and term frequencies (`counts`)."""
    terms, bounds = extract_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    row_term_keys, counts = np.unique(
        (bounds_to_row_indices(bounds) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    row_bounds = np.searchsorted(row_term_keys >> 32, np.arange(len(bounds)))
    return {
        "length": np.diff(bounds),
        "terms": to_list_array(row_term_keys.astype(np.int32), row_bounds),
        "counts": to_list_array(counts.astype(np.int32), row_bounds),
    }


def _build_term_vectors(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **_count_vocabulary_terms(batch["text"], vocabulary),
            }
        )


def _search_trees(
    item_ids: np.ndarray,
    queries: QueryBatch,
    ranks: np.ndarray,
    k: int,
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top `k` documents for each query, searching trees of up to `size` documents."""
    top_k = TopKResults(len(item_ids), k)
    for docs in (
        batch[start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    ):
        terms, counts = (
            docs[name].flatten().to_numpy() for name in ("terms", "counts")
        )
        bounds = counts_to_bounds(docs["terms"].value_lengths().to_numpy())
        tree = TermTree(
            docs["doc_id"].to_numpy(),
            docs["norm"].to_numpy(),
            ranks[terms],
            counts,
            bounds,
            len(ranks),
        )
        tree.search(queries, top_k)
    results = {
        "item_id": np.repeat(item_ids, k),
        "doc_id": top_k.doc_ids.ravel(),
        "score": top_k.scores.ravel(),
    }
    yield pa.record_batch(results).filter(results["score"] > 0)


def _search_block_top_k(texts: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """Return the top `k` documents per partition for each query item in a block."""
    query_texts = items["text"].combine_chunks()
    vocabulary = extract_terms(query_texts)[0].unique()
    vectors = stored(
        texts.mapInArrow(
            partial(_build_term_vectors, vocabulary), _TERM_VECTOR_SCHEMA
        ).filter("length > 0"),
        "term-vectors",
    )
    n_docs, n_terms = vectors.selectExpr("count(*)", "coalesce(sum(length), 1)").first()
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freq_table = (
        vectors.selectExpr("explode(terms) AS term").groupBy("term").count().toArrow()
    )
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()

    idf = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs.tolist()
    ]
    ranks = np.argsort(np.argsort(-doc_freqs, kind="stable"))
    query_vectors = _count_vocabulary_terms(query_texts, vocabulary)
    terms, term_freqs = (
        query_vectors[name].flatten().to_numpy() for name in ("terms", "counts")
    )
    queries = QueryBatch(
        ranks[terms],
        np.array(idf, np.int64)[terms] * term_freqs,
        query_vectors["terms"].offsets.to_numpy(),
    )

    tree_size = min(DOCUMENTS_PER_TREE, _COUNTS_PER_TREE // (len(vocabulary) + 1) + 1)
    vectors_with_norm = assign(
        vectors,
        norm=f"25 + CAST(75 * length AS decimal(19)) * {n_docs:d} DIV {n_terms:d}",
    )
    search_partition = partial(
        _search_trees, items["item_id"].to_numpy(), queries, ranks, k, tree_size
    )
    return vectors_with_norm.filter("size(terms) > 0").mapInArrow(
        search_partition, _TOP_K_SCHEMA
    )


def _iter_item_blocks(items: DataFrame) -> Iterator[pa.Table]:
    """Yield deduplicated query items in blocks that exceed `BLOCK_BYTES` by at most one item."""
    unique_items = deduplicate_by_id(
        items.selectExpr("item_id AS doc_id", "text")
    ).toDF("item_id", "text")
    size_expr = f"greatest(octet_length(text), {_MIN_ITEM_BYTES})"
    items_with_total = with_running_total(unique_items, [], ["item_id"], size_expr)
    items_with_block = stored(
        items_with_total.selectExpr(
            "item_id", "text", f"(running - {size_expr}) DIV {BLOCK_BYTES} AS block"
        ),
        "items",
    )
    for block_id in range(
        items_with_block.selectExpr("coalesce(max(block) + 1, 0)").first()[0]
    ):
        if len(block := items_with_block.filter(F.col("block") == block_id).toArrow()):
            yield block


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` documents per query in `items` (`item_id`, `text`) as `item_id`, `rank`, `doc_id` and `score`.

    Texts are tokenized with `extract_terms`. A term that occurs in `df` of the `N` documents with terms has IDF weight
    `floor(1000 ln((2N + 2) / (2 df + 1)))`. A document with `n` of the corpus's `L` terms has length norm
    `m = 25 + 75 n N / L`. Its score is the sum of `weight * (10^9 tf / (1000 tf + 8 m))` over the query terms, including
    repeats, using floor division. Only positive scores are returned, with ties broken by ascending id. Results are exact.

    Texts are not truncated. Null or empty texts have no terms and never match. In both inputs, rows with a null id are
    dropped and the rest are deduplicated by id, keeping the lexicographically greatest text. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("At least one document per item must be asked for.")
    texts = deduplicate_by_id(docs)
    block_results = (
        _search_block_top_k(texts, block, k) for block in _iter_item_blocks(items)
    )
    candidates = reduce(
        DataFrame.union,
        block_results,
        create_literal_df(docs.sparkSession, [], _TOP_K_SCHEMA),
    )
    return top_k_per_key(candidates, ["item_id"], ["score DESC", "doc_id"], k).select(
        "item_id", "rank", "doc_id", "score"
    )
