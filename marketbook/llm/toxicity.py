"""Lexicon-based toxicity scoring with fuzzy matching for misspellings and reduced weight for quoted terms.

Each distinct spelling of a term contributes the product of the term's weight at that edit distance, its context score,
and the probability that the term was intended. A document with total weight `w` is toxic with probability
`1 - exp(-w)`. This is a noisy-OR model: hits are independent evidence, so padding a text cannot dilute its score.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbook.functions.sql import to_aliased_columns
from marketbook.llm.arrays import to_struct_array
from marketbook.llm.corpus import apply_text_udf, stored, expand_struct
from marketbook.llm.levenshtein import SUFFIX_WILDCARD
from marketbook.llm.toxic_lexicon import estimate_typo_probabilities, learn_terms
from marketbook.llm.toxic_terms import HITS_SCHEMA, TermMatcher
from marketbook.llm.toxic_words import (
    INSULT,
    LEARNED,
    LEXICON,
    PROFANITY,
    SLIGHT,
    VIOLENCE,
)
from marketbook.operators.joins import fits_broadcast

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000

# Prior weights at edit distances 0, 1 and 2. One insult or two slights are enough to exceed the threshold.
_PRIORS = {
    INSULT: (1.4, 1.0, 0.7),
    SLIGHT: (0.7, 0.65, 0.4),
    PROFANITY: (0.7, 0.65, 0.4),
    VIOLENCE: (1.0, 0.7, 0.4),
    LEARNED: (0.7, 0.1, 0.05),
}
_BASE_PRIOR = 0.02

# Cap the weights so that a single slight, typo or negated insult stays below the threshold, even if the training data
# has no harmless uses of the term.
_DOUBTFUL_CEILING, _INSULT_CEILING = 1.0, 2.5
_PRIOR_PSEUDOCOUNT = 0.5
_EM_ITERATIONS = 300


class ToxicityModel(NamedTuple):
    """Parameters of the toxicity model.

    Attributes:
        lexicon: Category of each term.
        weights: Weights of each term at edit distances 0, 1 and 2.
        base: Baseline weight added to every document.
        familiar: Output of `estimate_typo_probabilities`.
    """

    lexicon: Mapping[str, str]
    weights: Mapping[str, Sequence[float]]
    base: float
    familiar: Mapping[str, float]


def read_lexicon(lexicon_df: DataFrame) -> dict[str, str]:
    """Collect `term` and `kind` rows into a lexicon, dropping rows with nulls and keeping each term's minimum kind."""
    terms = (
        lexicon_df.selectExpr("lower(trim(term)) AS term", "kind")
        .dropna()
        .groupBy("term")
        .agg(F.min("kind"))
    )
    if not fits_broadcast(terms):
        raise ValueError("This lexicon is too large to be sent to every task.")
    return dict(sorted(terms.collect()))


def build_prior_model(lexicon: Mapping[str, str] = LEXICON) -> ToxicityModel:
    """Build an untrained model from a lexicon, using the prior weights.

    A lexicon maps lower-case words, or stems that end in `*`, to `insult`, `slight`, `profanity` or `violence`.
    """
    for term, kind in lexicon.items():
        if (
            kind not in _PRIORS
            or term != term.lower()
            or not term.removesuffix(SUFFIX_WILDCARD).isalpha()
        ):
            raise ValueError(
                f"{term!r} is not one lower-case word or stem, or {kind!r} is no kind of term."
            )
    return ToxicityModel(
        dict(lexicon),
        {term: _PRIORS[kind] for term, kind in lexicon.items()},
        _BASE_PRIOR,
        {},
    )


PRIOR_MODEL = build_prior_model()


def _fit_weights(
    prior: ToxicityModel, examples: Sequence[tuple[bool, Sequence]]
) -> ToxicityModel:
    """Fit weights by expectation maximisation, attributing each toxic label to its hits by their current weights."""
    term_offsets = {term: 1 + 3 * index for index, term in enumerate(prior.weights)}
    sparse_entries = [(row, 0, 1.0) for row in range(len(examples))]
    for row, (_, hits) in enumerate(examples):
        sparse_entries += [
            (row, term_offsets[hit.term] + hit.edits, hit.context * hit.credit)
            for hit in hits
        ]
    coo_matrix = np.array(sparse_entries).reshape(-1, 3).T
    row, column, context = (
        coo_matrix[0].astype(int),
        coo_matrix[1].astype(int),
        coo_matrix[2],
    )
    is_toxic = np.array([label for label, _ in examples], bool)

    weights = prior_weights = np.concatenate([[prior.base], *prior.weights.values()])
    max_weights = np.full(len(prior_weights), _DOUBTFUL_CEILING)
    max_weights[
        [
            0,
            *(
                term_offsets[term]
                for term, kind in prior.lexicon.items()
                if kind in (INSULT, LEARNED)
            ),
        ]
    ] = _INSULT_CEILING
    exposure = _PRIOR_PSEUDOCOUNT + np.bincount(column, context, len(prior_weights))
    for _ in range(_EM_ITERATIONS):
        p_toxic = -np.expm1(-np.bincount(row, context * weights[column], len(is_toxic)))
        expected_counts = weights * np.bincount(
            column, context * (is_toxic / p_toxic)[row], len(prior_weights)
        )
        weights = np.minimum(
            (_PRIOR_PSEUDOCOUNT * prior_weights + expected_counts) / exposure,
            max_weights,
        )
    return prior._replace(
        weights=dict(zip(term_offsets, weights[1:].reshape(-1, 3).tolist())),
        base=float(weights[0]),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicon: Mapping[str, str] = LEXICON,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Extend the lexicon and fit its weights on a hash-based sample of at most `max_examples` labelled document ids.

    `labels` has `doc_id` and `toxic` (0 or 1). Rows with a null in either are dropped, and an id with conflicting
    labels is treated as toxic. Examples are deduplicated by text and label, and null text is treated as empty. With no
    examples, the terms and weights are those of `build_prior_model`. Typo probabilities, which separate misspellings
    from legitimate similar words, are estimated over all documents, labelled or not.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(*to_aliased_columns(toxic="max(int(toxic)) > 0"))
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = stored(
        texts.selectExpr(
            "make_valid_utf8(coalesce(text, '')) AS text", "toxic"
        ).distinct(),
        "examples",
    )

    # Violent terms are usually harmless, so their presence alone does not explain a toxic label.
    learned_terms = learn_terms(
        examples, [term for term, kind in lexicon.items() if kind != VIOLENCE]
    )
    extended_lexicon = {
        **lexicon,
        **{term: LEARNED for term in learned_terms if term not in lexicon},
    }
    prior = build_prior_model(lexicon)._replace(
        lexicon=extended_lexicon,
        weights={term: _PRIORS[kind] for term, kind in extended_lexicon.items()},
        familiar=estimate_typo_probabilities(docs, extended_lexicon),
    )
    hits = apply_text_udf(
        TermMatcher(extended_lexicon, prior.familiar).hits, HITS_SCHEMA
    )
    return _fit_weights(prior, sorted(examples.select("toxic", hits).collect()))


def _score_texts(
    model: ToxicityModel, finder: TermMatcher, texts: pa.Array
) -> pa.Array:
    hits = finder.hits(texts)
    total_weights = [
        sum(
            model.weights[hit["term"]][hit["edits"]] * hit["context"] * hit["credit"]
            for hit in doc_hits
        )
        for doc_hits in hits.to_pylist()
    ]
    return to_struct_array(
        score=-np.expm1(-model.base - np.array(total_weights, float)), hits=hits
    )


def _toxicity_column(model: ToxicityModel) -> Column:
    return apply_text_udf(
        partial(_score_texts, model, TermMatcher(model.lexicon, model.familiar)),
        f"score double, hits {HITS_SCHEMA}",
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel = PRIOR_MODEL) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1) and `hits` (`word`, `term`, `edits`, `context` and `credit`).

    The score depends only on the row's full text. Rows are scored independently without a shuffle, so duplicates and
    null ids are preserved. Null or empty text gets the minimum score. Other columns are ignored, and empty input
    returns no rows.
    """
    return expand_struct(docs, _toxicity_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = PRIOR_MODEL, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows that score at or above `threshold`, preserving all input columns regardless of their names.

    Each row is scored on its own full text and needs no id, so duplicates are kept or dropped together. Null or empty
    text gets the minimum score. Empty input returns no rows.
    """
    return docs.filter(_toxicity_column(model)["score"] < threshold)
