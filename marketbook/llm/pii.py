"""PII detection and redaction with candidate generators and boosted trees. The scan runs entirely in the JVM.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always selected. Every
other candidate is scored by the trees, and selected if its calibrated probability reaches the threshold for its kind.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from marketbook.functions.sql import assign_once, let
from marketbook.llm import boosting, pii_examples
from marketbook.llm.corpus import create_literal_df
from marketbook.llm.pii_candidates import (
    GENERATORS,
    KINDS,
    generate_candidates,
    features,
    running,
)

MAX_EXAMPLES = 50_000
TARGET_PRECISION = 0.97
EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

_KIND_NAMES_EXPR = f"array{KINDS}"


class PiiModel(NamedTuple):
    """Boosted trees, their calibration slope and offset, and a probability threshold for each of `KINDS`."""

    trees: Sequence[boosting.Tree]
    slope: float
    offset: float
    thresholds: Sequence[float]


def _select_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """Return the lowest threshold of at least 0.5 that reaches the target precision on the held-out candidates."""
    for threshold in np.linspace(0.5, 0.99, 50):
        if labels[probs >= threshold].sum() >= precision * (probs >= threshold).sum():
            return float(threshold)
    return 1.0


def fit_pii_model(
    examples: DataFrame,
    precision: float = TARGET_PRECISION,
    max_examples: int = MAX_EXAMPLES,
) -> PiiModel:
    """Train on at most `max_examples` candidates from texts with labelled PII spans, as in `EXAMPLE_SCHEMA`.

    A candidate is positive if it lies within a labelled span of the same kind. A third of the texts, chosen by hash, is
    held out for calibration and threshold selection. Null and empty texts have no candidates, null spans mean no PII,
    and duplicate rows each count. Raises ValueError if no candidate is left to train on.
    """
    candidates = examples.selectExpr(
        "xxhash64(text) AS draw",
        "spans",
        f"explode({generate_candidates()}) AS candidate",
    )
    is_match = f"span.kind = {_KIND_NAMES_EXPR}[candidate.kind] AND span.start <= candidate.start AND span.end >= candidate.end"
    labelled = candidates.filter("NOT candidate.certain").selectExpr(
        "draw",
        "candidate.kind",
        f"coalesce(exists(spans, span -> {is_match}), false) AS label",
        features("candidate"),
    )
    rows = (
        labelled.toDF("draw", "kind", "label", "features")
        .orderBy(1, 2, 3, 4)
        .limit(max_examples)
        .collect()
    )
    held_out = np.array([row.draw % 3 == 0 for row in rows], bool)
    if held_out.all():
        raise ValueError("The examples give no candidate to train on.")
    _, kinds, labels, feature_matrix = map(np.array, zip(*rows))

    trees = boosting.fit_trees(feature_matrix[~held_out], labels[~held_out])
    kinds, labels, scores = (
        kinds[held_out],
        labels[held_out],
        boosting.predict_margins(trees, feature_matrix[held_out]),
    )
    slope, offset = boosting.fit_calibration(scores, labels)
    probs = boosting.sigmoid(slope * scores + offset)
    thresholds = [
        _select_threshold(probs[kinds == kind], labels[kinds == kind], precision)
        for kind in range(len(KINDS))
    ]
    return PiiModel(trees, slope, offset, thresholds)


def default_pii_model(spark: SparkSession) -> PiiModel:
    """Train a model on the synthetic English sentences bundled with the library."""
    return fit_pii_model(
        create_literal_df(spark, pii_examples.generate_seed_examples(), EXAMPLE_SCHEMA)
    )


def _select_spans(model: PiiModel) -> str:
    """Build SQL for the sorted `proposed` spans that reach their threshold.

    Uncertain spans contained in a neighbouring span are dropped.
    """
    margin = let(
        "numbers", features("span"), boosting.margin_sql(model.trees, "numbers")
    )
    prob = f"if(span.certain, 1D, 1 / (1 + exp(-({float(model.slope)!r}D * {margin} + {float(model.offset)!r}D))))"
    sortable = f"struct(span.start, -span.end AS back, NOT span.certain AS doubtful, span.kind, {prob} AS chance)"
    thresholds = f"array({', '.join(f'{float(threshold)!r}D' for threshold in model.thresholds)})"
    scored = f"transform(proposed, span -> {sortable})"
    accepted = (
        f"sort_array(filter({scored}, span -> span.chance >= {thresholds}[span.kind]))"
    )
    is_nested = f"exists(sequence(1, {len(GENERATORS)}), gap -> gap <= at AND passed[at - gap].back <= span.back)"
    output_struct = (
        f"struct({_KIND_NAMES_EXPR}[span.kind] AS kind, span.start, -span.back AS end, span.chance AS probability,"
        " NOT span.doubtful AS certain)"
    )
    selected = f"filter(passed, (span, at) -> NOT (span.doubtful AND {is_nested}))"
    return let("passed", accepted, f"transform({selected}, span -> {output_struct})")


def _redact_spans() -> str:
    """Build SQL that replaces each run of overlapping `spans` in `text` with the first span's kind.

    The text is sliced as UTF-32, which allows indexing a character without scanning from the start.
    """

    def slice_text(start: str, end: str) -> str:
        return f"decode(X'0000FEFF' || substr(wide, 4 * {start} + 1, 4 * ({end} - {start})), 'UTF-32')"

    prev_end = "coalesce(get(covered, at - 1), 0)"
    fragment = f"if(span.start < {prev_end}, '', {slice_text(prev_end, 'span.start')} || '[' || upper(span.kind) || ']')"
    suffix = slice_text("element_at(covered, -1)", "length(text)")
    redacted = f"array_join(transform(spans, (span, at) -> {fragment}), '') || {suffix}"
    max_ends = running("spans.end", "greatest(own, earlier)")
    return f"if(size(spans) = 0, text, {let('wide', "encode(text, 'UTF-32')", let('covered', max_ends, redacted))})"


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's `doc_id`, its PII `spans`, and its `redacted` text with the spans replaced by `[KIND]`.

    A span has `kind`, `start` and `end` (zero-based code points, end exclusive), `probability`, and `certain`, which is
    true if the format alone identifies it as PII. Spans may overlap, and are ordered by start, longest first.

    Each row is scanned independently and in full, without a shuffle, so duplicate rows and null ids are preserved.
    Null or empty text has no spans and is unchanged. Other columns are ignored, and empty input gives empty output.
    """
    candidates = assign_once(
        docs.select("doc_id", "text"), proposed=generate_candidates()
    )
    return assign_once(candidates, spans=_select_spans(model)).selectExpr(
        "doc_id", "spans", f"{_redact_spans()} AS redacted"
    )
