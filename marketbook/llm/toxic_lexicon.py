"""Adapt a lexicon to a corpus: learn terms from labeled examples and identify real words that resemble typos of terms."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.functions.sql import to_aliased_columns
from marketbook.llm.arrays import slice_batches
from marketbook.llm.corpus import apply_text_udf
from marketbook.llm.levenshtein import SUFFIX_WILDCARD
from marketbook.llm.toxic_terms import OCCURRENCES_SCHEMA, TermMatcher, extract_words
from marketbook.operators.joins import prepare_for_skew_join
from marketbook.sources.scratch import materialize

_STEM_LENGTHS = range(4, 13)
_MIN_SUPPORT = 4
_MIN_TOXIC_TO_CLEAN_RATIO = 2
_MIN_OCCURRENCES_TO_COVER = 2

# Expected count of a given typo: a baseline, a rate per exact match of the term and a rate per match of any spelling.
_TYPOS_ANYWAY = 2
_TYPOS_PER_EXACT_USE = 0.01
_TYPOS_PER_USE = 0.001


def _words(texts: pa.Array) -> list[list[str]]:
    return [extract_words(text) for text in pc.utf8_lower(texts).to_pylist()]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        counts_by_label = {False: Counter(), True: Counter()}
        for words, is_toxic in zip(_words(batch["text"]), batch["toxic"].to_pylist()):
            counts_by_label[is_toxic].update(set(words))
        for is_toxic, doc_freqs in counts_by_label.items():
            if doc_freqs:
                yield pa.record_batch(
                    {
                        "word": list(doc_freqs),
                        "toxic": [is_toxic] * len(doc_freqs),
                        "n": list(doc_freqs.values()),
                    }
                )


def _candidates(examples_df: DataFrame) -> dict[str, int]:
    """Return the words and stems that occur mostly in toxic examples, mapped to their counts in clean examples."""
    words_df = examples_df.mapInArrow(
        _count_words, "word string, toxic boolean, n bigint"
    ).groupBy("word")
    words_df = words_df.agg(
        *to_aliased_columns(toxic="sum(if(toxic, n, 0))", clean="sum(if(toxic, 0, n))")
    )
    stem_lengths_expr = f"filter(sequence({_STEM_LENGTHS[0]}, {_STEM_LENGTHS[-1]}), n -> n < length(word))"
    forms_expr = f"array_append(transform({stem_lengths_expr}, n -> concat(left(word, n), '{SUFFIX_WILDCARD}')), word)"
    terms_df = words_df.selectExpr(
        f"explode({forms_expr}) AS term", "toxic", "clean"
    ).groupBy("term")
    terms_df = terms_df.agg(*to_aliased_columns(toxic="sum(toxic)", clean="sum(clean)"))
    candidates_df = terms_df.filter(
        f"toxic >= greatest({_MIN_SUPPORT}, {_MIN_TOXIC_TO_CLEAN_RATIO} * clean)"
    )
    return dict(candidates_df.select("term", "clean").collect())


def _count_term_occurrences(terms: Collection[str], texts: pa.Array) -> pa.Array:
    """Count the occurrences of each word or stem in `terms` per text, without fuzzy matching."""
    counts_by_text = []
    for words in _words(texts):
        term_counts = Counter()
        for word, count in Counter(words).items():
            for form in (
                word,
                *(word[:n] + SUFFIX_WILDCARD for n in _STEM_LENGTHS if n < len(word)),
            ):
                if form in terms:
                    term_counts[form] += count
        counts_by_text.append(list(term_counts.items()))
    return pa.array(
        counts_by_text, pa.list_(pa.struct({"term": pa.string(), "n": pa.int32()}))
    )


def _greedy_set_cover(
    documents: Sequence[list[tuple[str, int]]],
    clean_counts: Mapping[str, int],
    known_terms: Collection[str],
) -> list[str]:
    """Repeatedly select the term with the highest marginal gain in coverage of the toxic documents.

    Words that merely co-occur with abuse, such as the other words of a widely copied insult, add no coverage.
    """
    postings = defaultdict(list)
    uncovered = [_MIN_OCCURRENCES_TO_COVER] * len(documents)
    for doc_idx, term_counts in enumerate(documents):
        for term, count in term_counts:
            postings[term].append((doc_idx, count))

    def mark_covered(term: str) -> None:
        for doc_idx, count in postings.pop(term, []):
            uncovered[doc_idx] = max(uncovered[doc_idx] - count, 0)

    def priority_key(term: str) -> tuple:
        gain = (
            sum(min(count, uncovered[doc_idx]) for doc_idx, count in postings[term])
            - _MIN_TOXIC_TO_CLEAN_RATIO * clean_counts[term]
        )
        return (
            -gain,
            -sum(count for _, count in postings[term]),
            term.endswith(SUFFIX_WILDCARD),
            -len(term),
            term,
        )

    for term in known_terms:
        mark_covered(term)
    # Lazy greedy selection: gains never increase, so the top term is the best if its queued priority is still current.
    selected = []
    heap = sorted(map(priority_key, postings))
    while heap and -heap[0][0] >= _MIN_OCCURRENCES_TO_COVER:
        if (current_priority := priority_key(heap[0][-1])) == heap[0]:
            selected.append(heapq.heappop(heap)[-1])
            mark_covered(selected[-1])
        else:
            heapq.heapreplace(heap, current_priority)
    return selected


def _find_common_stems(terms: Sequence[str], candidates: Collection[str]) -> list[str]:
    """Return candidate stems that are the longest common prefix of two terms, to cover unseen word forms."""
    sorted_terms = sorted(term.removesuffix(SUFFIX_WILDCARD) for term in terms)
    stems = {commonprefix(pair) + SUFFIX_WILDCARD for pair in pairwise(sorted_terms)}
    return sorted(
        stems.intersection(candidates).difference(terms),
        key=lambda stem: (-len(stem), stem),
    )


def learn_terms(examples_df: DataFrame, known_terms: Collection[str]) -> list[str]:
    """Learn words and stems that cover the toxic examples (`text`, `toxic`) not covered by `known_terms`.

    Stems shared by several learned terms come last, so that a word matches its most specific term.
    """
    candidates = _candidates(examples_df)
    term_counts_col = apply_text_udf(
        partial(_count_term_occurrences, {*candidates, *known_terms}),
        "array<struct<term: string, n: int>>",
    )
    selected = _greedy_set_cover(
        [
            row[0]
            for row in examples_df.filter("toxic").select(term_counts_col).collect()
        ],
        candidates,
        known_terms,
    )
    return selected + _find_common_stems(selected, candidates)


def estimate_typo_probabilities(
    docs_df: DataFrame, lexicon: Mapping[str, str]
) -> dict[str, float]:
    """Estimate typo probabilities for fuzzy matches that are too frequent in the corpus to be just typos, like "idiom".

    The probability is the expected typo count over the observed count. Occurrences between the same two words are
    deduplicated, so copies of a text do not inflate a typo's count. The result is small, as each word in it accounts
    for over 0.1% of its term's occurrences.
    """
    occurrences_df = docs_df.select(
        F.inline(apply_text_udf(TermMatcher(lexicon, {}).uses, OCCURRENCES_SCHEMA))
    ).distinct()
    word_counts_df = materialize(
        occurrences_df.groupBy("word", "term", "edits").count()
    )
    expected_typos_expr = f"{_TYPOS_ANYWAY} + sum(count * ({_TYPOS_PER_USE}D + if(edits = 0, {_TYPOS_PER_EXACT_USE}D, 0)))"
    fuzzy_matches_df = word_counts_df.filter("edits > 0").join(
        prepare_for_skew_join(
            word_counts_df.groupBy("term").agg(
                *to_aliased_columns(typos=expected_typos_expr)
            )
        ),
        "term",
    )
    return dict(
        sorted(
            fuzzy_matches_df.filter("count > typos")
            .selectExpr("word", "typos / count")
            .collect()
        )
    )
