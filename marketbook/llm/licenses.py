"""Paragraph-level license family detection. The scan runs entirely in the JVM.

A one-vs-rest logistic regression on word n-grams predicts which families a paragraph mentions (multi-label). A
prediction is confirmed only if the paragraph also contains most of one of that family's templates. An additional
regression detects any license mention, reported as `unknown` if no family is confirmed. Negated clauses are stripped
before classification. SPDX tags are unambiguous, so they are parsed instead of classified (see `spdx`).
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product
from operator import and_, or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook.functions.sql import assign, assign_once, let, to_aliased_columns
from marketbook.llm import license_texts, spdx
from marketbook.llm.arrays import counts_to_bounds, bounds_to_row_indices
from marketbook.llm.boosting import sigmoid
from marketbook.llm.corpus import create_literal_df
from marketbook.llm.license_texts import PROPRIETARY, RESERVED, UNKNOWN
from marketbook.operators.joins import prepare_lookup_table, prepare_for_skew_join
from marketbook.operators.ordered import over, top_k_per_key
from marketbook.sources.scratch import materialize

MAX_EXAMPLES = 20_000
MIN_SIMILARITY = 0.8

_BIAS_FEATURE = ""
_RIDGE, _RIDGE_BELOW_ZERO = 2e-5, 1e-3
_TRAINING_STEPS = 100
_HEADER_GAP = 2
_MIN_KEYWORD_LENGTH = 5
_ALNUM_CHARS = r"\p{L}\p{N}"

# Split paragraphs on blank lines and on line breaks that follow a sentence. Other line breaks are treated as wrapping.
_PARAGRAPHS_EXPR = r"split(text, r'(?<=[.!?])\r?\n\s*+|\n[ \t\r]*+\n\s*+')"

# Matches a negation such as "not released under the MIT License" through the end of its clause.
_NEGATION_PATTERN = (
    r"(?s)(?:\b(?:not|never|no longer|cannot)|n[\x27’]t)\s++(?:\w++\s++){0,2}?"
    r"(?:under|(?:covered|governed) by|subject to|compatible with)\b.{0,160}?(?=[,;]|[.!?](?:\s|$)|\bbut\b|$)"
)


class LicenseModel(NamedTuple):
    """Per-family n-gram `weights` and `templates`, plus the `cues` (substrings) that indicate a license mention."""

    families: Sequence[str]
    weights: Mapping[str, Sequence[float]]
    templates: Mapping[str, Sequence[str]]
    cues: Sequence[str]


def _plain(text: str) -> str:
    """Return SQL that lowercases the text and normalizes "licence" to "license"."""
    return f"replace(lower({text}), 'licence', 'license')"


def _strip_negations_and_tags(text: str) -> str:
    """Return SQL that normalizes the text and strips negated clauses and SPDX tags."""
    return f"regexp_replace({_plain(text)}, r'{_NEGATION_PATTERN}|{spdx.TAG_PATTERN}', ' ')"


def _words(text: str) -> str:
    return f"regexp_extract_all({_plain(text)}, r'[{_ALNUM_CHARS}]+', 0)"


def _has_phrase(normalized: Column, phrase: str) -> Column:
    """Check for a whole-word match of the phrase. Substring checks run first because they are cheaper than the regex."""
    first, *rest = words = phrase.split()
    pattern = (
        f"[^{_ALNUM_CHARS}]++".join([f"{first}(?<![{_ALNUM_CHARS}]{first})", *rest])
        + f"(?![{_ALNUM_CHARS}])"
    )
    return reduce(and_, [*map(normalized.contains, words), normalized.rlike(pattern)])


def has_cue_or_phrase(
    text: str, cues: Sequence[str], phrases: Sequence[str] = ()
) -> Column:
    """Check whether the text contains any cue as a substring or any phrase as whole words."""

    def matches_any(normalized: Column) -> Column:
        return reduce(
            or_,
            [
                *map(normalized.contains, cues),
                *(_has_phrase(normalized, phrase) for phrase in phrases),
            ],
            F.lit(False),
        )

    computed_once = F.array(F.expr(_plain(text)))
    return F.exists(computed_once, matches_any)


def _extract_ngrams(text: str) -> str:
    """Return SQL for the distinct word unigrams, bigrams and trigrams of the text."""
    bigram = "word || ' ' || get(words, at + 1)"
    ngrams = f"transform(words, (word, at) -> array(word, {bigram}, {bigram} || ' ' || get(words, at + 2)))"
    return let(
        "words", _words(text), f"array_distinct(array_compact(flatten({ngrams})))"
    )


def _fit_weights(
    features: Sequence[Sequence[int]], targets: np.ndarray, num_features: int
) -> np.ndarray:
    """Minimize each family's mean log loss using AdaGrad with momentum.

    Feature 0 is the bias, and every feature must occur in at least one row. The L2 penalty is stronger on negative
    weights so that unrelated words in a paragraph do not cancel out a license mention.
    """
    columns = np.concatenate(features)
    bounds = counts_to_bounds([len(row) for row in features])
    column_order = np.argsort(columns, kind="stable")
    rows = bounds_to_row_indices(bounds)[column_order]
    column_starts = np.searchsorted(columns[column_order], np.arange(num_features))
    weights, velocity, squared_grad_sum = np.zeros(
        (3, targets.shape[1], num_features), np.float32
    )
    weights[:, 0], is_ngram = (
        np.log(targets.mean(axis=0) + 1e-3),
        np.arange(num_features) > 0,
    )
    for _ in range(_TRAINING_STEPS):
        errors = (
            sigmoid(np.add.reduceat(weights.take(columns, 1), bounds[:-1], 1))
            - targets.T
        ) / len(targets)
        gradients = np.add.reduceat(errors.take(rows, 1), column_starts, 1)
        gradients += (
            is_ngram * np.where(weights > 0, _RIDGE, _RIDGE_BELOW_ZERO) * weights
        )
        squared_grad_sum += np.square(gradients)
        velocity = 0.9 * velocity - 0.2 * gradients / (
            np.sqrt(squared_grad_sum) + 0.003
        )
        weights += velocity
    return weights.T


def _calibrate(scores: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Grid-search the score scale and offset that minimize held-out log loss. Return (1, 0) if there are no examples."""
    smoothed_targets = (targets * len(targets) + 0.5) / (len(targets) + 1)

    def loss(params: tuple[float, float]) -> float:
        calibrated = scores * params[0] + params[1]
        return (np.logaddexp(0, calibrated) - smoothed_targets * calibrated).sum()

    return min(
        [(1.0, 0.0), *product(np.geomspace(0.25, 4, 17), np.linspace(-4, 4, 17))],
        key=loss,
    )


def fit_license_model(
    examples: DataFrame,
    templates: Mapping[str, Sequence[str]],
    cues: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> LicenseModel:
    """Train on up to `max_examples` rows of `paragraph` and `families`, using the `held_out` rows for calibration.

    Negative examples have an empty `families` list. The vocabulary includes every n-gram in the training rows. Rows
    with nulls are dropped, and duplicate rows are kept. Raises ValueError if no training rows remain.
    """
    valid_df = examples.select("paragraph", "families", "held_out").dropna()
    sample_df = valid_df.orderBy(F.xxhash64("paragraph"), *valid_df.columns).limit(
        max_examples
    )
    rows = sample_df.select(
        "families",
        "held_out",
        *to_aliased_columns(
            grams=_extract_ngrams(_strip_negations_and_tags("paragraph"))
        ),
    ).collect()
    held_out = np.array([row.held_out for row in rows], bool)
    if held_out.all():
        raise ValueError("There is no example to train on.")
    vocab = sorted(
        {
            _BIAS_FEATURE,
            *(ngram for row in rows if not row.held_out for ngram in row.grams),
        }
    )
    vocab_index = {ngram: i for i, ngram in enumerate(vocab)}
    features = [
        [
            vocab_index[ngram]
            for ngram in (_BIAS_FEATURE, *row.grams)
            if ngram in vocab_index
        ]
        for row in rows
    ]
    families = sorted(
        {UNKNOWN, *(family for row in rows for family in row.families if family)}
    )
    targets = np.array(
        [[family in row.families for family in families] for row in rows], np.float32
    )
    targets[:, families.index(UNKNOWN)] = [
        bool(set(row.families) - {RESERVED}) for row in rows
    ]

    weights = _fit_weights(
        [features[i] for i in np.flatnonzero(~held_out)],
        targets[~held_out],
        len(vocab_index),
    )
    scores = np.array([weights[row].sum(axis=0) for row in features])
    is_unknown = np.array(families) == UNKNOWN
    for family_mask in (is_unknown, ~is_unknown):
        scale, offset = _calibrate(
            scores[held_out][:, family_mask], targets[held_out][:, family_mask]
        )
        weights[:, family_mask] *= scale
        weights[vocab_index[_BIAS_FEATURE], family_mask] += offset
    return LicenseModel(
        families,
        dict(zip(vocab, weights.astype(float).round(4).tolist())),
        templates,
        cues,
    )


def default_license_model(spark: SparkSession) -> LicenseModel:
    """Train a model for common software and content licenses on the bundled seed examples."""
    schema = "paragraph string, families array<string>, held_out boolean"
    examples = create_literal_df(spark, license_texts.generate_seed_examples(), schema)
    return fit_license_model(examples, license_texts.templates(), license_texts.CUES)


def select_key_phrases(
    spark: SparkSession, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> list[str]:
    """Select prefilter phrases such that any paragraph matching a template contains a cue or one of the phrases.

    Phrases are picked greedily from each template until too few uncovered n-grams remain to reach `min_similarity`.
    Words containing a cue are preferred, then long words, then bigrams, since short words are too common to filter on.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1.")

    def is_cue_word(ngram: str) -> bool:
        return " " not in ngram and any(cue in ngram for cue in model.cues)

    def priority_key(ngram: str) -> tuple:
        num_words = len(ngram.split())
        return (
            is_cue_word(ngram),
            num_words == 1 and len(ngram) >= _MIN_KEYWORD_LENGTH,
            num_words == 2,
            len(ngram),
            ngram,
        )

    def find_uncovered(phrases: set[str], ngrams: Sequence[str]) -> list[str]:
        return [
            ngram
            for ngram in ngrams
            if not any(f" {phrase} " in f" {ngram} " for phrase in phrases)
        ]

    templates = [
        {"template": text} for texts in model.templates.values() for text in texts
    ]
    selected = set()
    for (ngrams,) in (
        create_literal_df(spark, templates, "template string")
        .selectExpr(_extract_ngrams("template"))
        .collect()
    ):
        while (uncovered := find_uncovered(selected, ngrams)) and len(uncovered) / len(
            ngrams
        ) >= min_similarity:
            selected.add(max(uncovered, key=priority_key))
    return sorted(phrase for phrase in selected if not is_cue_word(phrase))


def _predict_families(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return one row per paragraph and `predicted` family, with its `probability` and template `similarity`."""
    spark = paragraphs.sparkSession
    weights = [
        {"gram": ngram, "weights": values} for ngram, values in model.weights.items()
    ]
    weights = prepare_lookup_table(
        create_literal_df(spark, weights, "gram string, weights array<double>")
    )
    families = [
        {"choice": i, "predicted": name, "texts": model.templates.get(name, [])}
        for i, name in enumerate(model.families)
    ]
    families = create_literal_df(
        spark, families, "choice int, predicted string, texts array<string>"
    )
    families = assign_once(
        families,
        templates=f"transform(texts, template -> {_extract_ngrams('template')})",
    )

    features_df = assign_once(
        paragraphs, grams=_extract_ngrams(_strip_negations_and_tags("paragraph"))
    )
    ngrams_df = features_df.selectExpr(
        "wording", f"explode(array_append(grams, '{_BIAS_FEATURE}')) AS gram"
    )
    weight_sums = ", ".join(f"sum(weights[{i}])" for i in range(len(model.families)))
    scores_df = (
        ngrams_df.join(weights, "gram")
        .groupBy("wording")
        .agg(*to_aliased_columns(scores=f"array({weight_sums})"))
    )
    predictions = scores_df.selectExpr(
        "wording", "posexplode(scores) AS (choice, score)"
    ).filter("round(score, 6) > 0")
    containment = "transform(templates, template -> size(array_intersect(template, grams)) / size(template))"
    metric_cols = to_aliased_columns(
        probability="1 / (1 + exp(-round(score, 6)))",
        similarity=f"coalesce(array_max({containment}), 0D)",
    )
    joined_df = predictions.join(F.broadcast(families), "choice").join(
        features_df, "wording"
    )
    return joined_df.select("wording", "paragraph", "predicted", *metric_cols)


def _detect_families(
    paragraphs: DataFrame, model: LicenseModel, min_similarity: float
) -> DataFrame:
    """Combine classifier predictions and SPDX tags, keeping the best evidence per distinct paragraph and family."""
    is_confirmed = F.col("similarity") >= min_similarity
    predictions = _predict_families(paragraphs, model).filter(
        is_confirmed
        | has_cue_or_phrase(_strip_negations_and_tags("paragraph"), model.cues)
    )
    predictions = predictions.withColumn(
        "family", F.when(is_confirmed, F.col("predicted")).otherwise(UNKNOWN)
    )
    has_known_family = (
        f"any(family NOT IN ('{UNKNOWN}', '{RESERVED}')) {over(['wording'])}"
    )
    predictions = assign(predictions, explained=has_known_family).filter(
        f"family != '{UNKNOWN}' OR NOT explained"
    )
    spdx_df = paragraphs.selectExpr(
        "wording", f"inline({spdx.extract_license_families(_plain('paragraph'))})"
    )
    findings = predictions.drop("paragraph").unionByName(
        assign(spdx_df, probability="1D"), allowMissingColumns=True
    )
    return top_k_per_key(
        findings,
        ["wording", "family"],
        ["required DESC", "similarity DESC", "predicted"],
        1,
    )


def _resolve_rights_reserved(findings: DataFrame) -> DataFrame:
    """Drop "All rights reserved" from the headers that also name a licence, and call it proprietary elsewhere."""
    row_key = ["doc_id", "text_hash"]
    is_header_start = f"int(coalesce(place - lag(place) {over(row_key, ['place'])} > {_HEADER_GAP}, true))"
    headers_df = assign(
        assign(findings, opens=is_header_start),
        header=f"sum(opens) {over(row_key, ['place'])}",
    )
    flagged_df = assign(
        headers_df, granted=f"any(family != '{RESERVED}') {over([*row_key, 'header'])}"
    )
    filtered_df = flagged_df.filter(f"family != '{RESERVED}' OR NOT granted")
    return assign(
        filtered_df, family=f"if(family = '{RESERVED}', '{PROPRIETARY}', family)"
    )


def find_license_paragraphs(
    docs: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return one row per `paragraph` and detected license `family`, with its `doc_id` and zero-based index `place`.

    `predicted` is a family with a classifier `probability` above 0.5. `similarity` is the fraction of a template's
    n-grams found in the paragraph, for that family's best-matching template. `family` is the predicted family if
    `similarity` reaches `min_similarity`. Otherwise it is `unknown`, provided the paragraph contains a model cue. Rows
    from SPDX tags have probability 1, and `required` indicates whether the family is mandatory or one of several options.

    Each distinct paragraph is classified once. Paragraphs with no cue and no phrase from `select_key_phrases` cannot be
    confirmed, so they are skipped. Texts are not truncated. Null and empty texts produce no rows, duplicate rows produce
    duplicate output, and null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    search_terms = [*model.cues, "spdx-license"], select_key_phrases(
        docs.sparkSession, model, min_similarity
    )
    candidates = assign(
        docs.select("doc_id", "text").filter(has_cue_or_phrase("text", *search_terms)),
        text_hash="xxhash64(text)",
    )
    exploded_df = candidates.selectExpr(
        "doc_id", "text_hash", f"posexplode({_PARAGRAPHS_EXPR}) AS (place, paragraph)"
    )
    paragraphs = materialize(
        assign(
            exploded_df.filter(has_cue_or_phrase("paragraph", *search_terms)),
            wording="unhex(sha2(paragraph, 256))",
        )
    )
    findings = _detect_families(
        paragraphs.select("wording", "paragraph").distinct(), model, min_similarity
    )
    resolved_df = _resolve_rights_reserved(
        paragraphs.join(prepare_for_skew_join(findings), "wording")
    )
    evidence_cols = ("predicted", "probability", "similarity", "required")
    return resolved_df.select("doc_id", "place", "paragraph", "family", *evidence_cols)


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each row's `doc_id` with its sorted, confirmed `families` and the first one mentioned as `license`.

    The first mention is used because a license text starts with its own name and may reference others later. Ties
    within a paragraph are broken by highest probability, then by name. `license` is `unknown` if the document mentions
    only unrecognized licenses, and `none` if it mentions none (including null or empty text). `probability` is null
    unless `license` is confirmed. `required` lists the families that the SPDX tags impose whichever option is chosen.

    Rows that share an id (including null) each get the combined findings for that id. Texts are not truncated, other
    columns are ignored, and empty input returns no rows.
    """
    known_filter = f"FILTER (WHERE family != '{UNKNOWN}')"
    agg_cols = to_aliased_columns(
        best=f"min((place, -round(probability, 6) AS doubt, family)) {known_filter}",
        families=f"collect_set(family) {known_filter}",
        required="collect_set(family) FILTER (WHERE required)",
    )
    doc_findings = (
        find_license_paragraphs(docs, model, min_similarity)
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(*agg_cols)
    )
    summary_cols = to_aliased_columns(
        license=f"coalesce(best.family, if(families IS NULL, 'none', '{UNKNOWN}'))",
        probability="-best.doubt",
        families="sort_array(coalesce(families, array()))",
        required="sort_array(coalesce(required, array()))",
    )
    return (
        docs.select("doc_id")
        .join(doc_findings, F.expr("doc_id <=> found_in"), "left")
        .select("doc_id", *summary_cols)
    )
