"""Mix corpus sources to target weights using capped water-filling. Everything runs in the JVM.

A word budget is allocated in proportion to the weights. Sources that would exceed the epoch limit are capped, and the
excess is redistributed by weight until no source exceeds its cap. Each source then contributes full epochs of its
documents, plus a seeded sample for the remaining partial epoch.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.operators.joins import prepare_lookup_table, prepare_for_skew_join
from marketbook.operators.ordered import with_ordinal, with_running_total
from marketbook.sources.scratch import materialize

_WORD_COUNT_EXPR = r"coalesce(bigint(regexp_count(text, r'[^\x20\x09-\x0D]+')), 0L)"
_COPY_COUNT_EXPR = (
    "if(size = 0, 0L, epochs + int((draw <= last_draw OR draw = extra_draw) IS TRUE))"
)


def _join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join `lookup_df` on `source` using null-safe equality."""
    renamed_df = lookup_df.withColumnRenamed("source", "fact_source")
    return df.join(renamed_df, F.expr("source <=> fact_source"), "left").drop(
        "fact_source"
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign a `weight` to each `source` by cycling through `pattern` in sorted source order, nulls last."""
    sources = with_ordinal(
        docs.select("source").distinct(), ["isnull(source)", "source"]
    )
    pattern_index = F.expr(f"int((ordinal - 1) % {len(pattern)})")
    return sources.select(
        "source",
        F.get(F.lit([float(weight) for weight in pattern]), pattern_index).alias(
            "weight"
        ),
    )


def allocate_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add a `target` word count per source, allocating `share` times the total `source_size` by `weight`.

    The water-filling level is the number of words per unit of weight. Each iteration caps the sources that reach their
    limit and raises the level for the rest. An iteration is a single aggregation, so the sources are never collected.
    """
    sources = materialize(
        sources.withColumn(
            "cap", F.expr("if(weight > 0, source_size, 0)") * float(max_epochs)
        )
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("cap") <= level * F.col("weight")
        agg_cols = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        num_capped, capped_words, uncapped_weight = sources.agg(*agg_cols).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least("cap", level * F.col("weight"))
            ).drop("cap")
        level = max(level, (budget - (capped_words or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _sample_partial_epoch(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Select the documents that fill each source's `remainder`: all draws up to `last_draw`, plus `extra_draw`.

    `last_draw` ends the longest prefix that fits. `extra_draw` is the draw that most reduces the remaining gap, if any.
    """
    draws = (
        doc_sizes.filter("size > 0")
        .groupBy("source", "draw")
        .agg(*to_aliased_columns(size="sum(size)"))
    )
    draws = _join_on_source(draws, remainders).filter("remainder > 0")
    draws = with_running_total(draws, ["source"], ["draw"], "size")
    budget_filter = "FILTER (WHERE running <= remainder)"
    cutoffs = draws.groupBy("source").agg(
        *to_aliased_columns(
            last_draw=f"max(draw) {budget_filter}",
            gap=f"max(remainder) - coalesce(max(running) {budget_filter}, 0)",
        )
    )
    best_fit = "min((abs(size - gap) AS miss, draw)) FILTER (WHERE running > remainder AND size < 2 * gap)"
    selection_df = (
        _join_on_source(draws, prepare_for_skew_join(cutoffs))
        .groupBy("source", "last_draw")
        .agg(*to_aliased_columns(closest=best_fit))
    )
    return selection_df.selectExpr("source", "last_draw", "closest.draw AS extra_draw")


class SourceMix:
    """A weighted mix sized at `share` times the corpus word count, with each `source` capped at `max_epochs` epochs.

    `weights` has columns `source` and `weight`. Sources with a missing, non-positive or non-finite weight are excluded.
    If a source has several weights, the largest is used. If the budget exceeds the total of the caps, every weighted
    source contributes its cap.

    Documents are never split, so a source can miss its target by up to half a document, though typically by only a word
    or two. Sampling depends only on the seed, id and text, so it is independent of partitioning.

    Words are delimited by ASCII whitespace, and texts are not truncated. Null and empty texts have no words and are
    never sampled. Null is treated as a regular source, and null ids are preserved. Duplicate rows are each counted and
    are sampled together. Other columns are ignored, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        share: float,
        max_epochs: float,
        seed: int = 0,
    ):
        if not (0 <= share < math.inf and 0 < max_epochs < math.inf):
            raise ValueError(
                "The share must not be negative, the most epochs must be positive, and both finite."
            )
        self._docs = docs
        self._measures = to_aliased_columns(
            size=_WORD_COUNT_EXPR, draw=f"xxhash64({seed:d}L, doc_id, text)"
        )
        self._measured = materialize(docs.select("doc_id", "source", *self._measures))

        valid_weights = weights.selectExpr("source", "double(weight) AS weight").filter(
            "weight > 0 AND weight < double('inf')"
        )
        source_sizes = self._measured.groupBy("source").agg(
            *to_aliased_columns(source_size="sum(size)")
        )
        sources = _join_on_source(
            source_sizes,
            valid_weights.groupBy("source").agg(
                *to_aliased_columns(weight="max(weight)")
            ),
        )
        targets = allocate_targets(sources.fillna({"weight": 0.0}), share, max_epochs)
        targets = assign(
            targets, epochs="coalesce(floor(try_divide(target, source_size)), 0L)"
        )
        remainders = prepare_lookup_table(
            targets.selectExpr("source", "target - epochs * source_size AS remainder")
        )
        self._quotas = prepare_lookup_table(
            _join_on_source(targets, _sample_partial_epoch(self._measured, remainders))
        )

    def sources(self) -> DataFrame:
        """Return each `source` with its `source_size` in words, `weight`, `target` and number of full `epochs`."""
        return self._quotas.select(
            "source", "source_size", "weight", "target", "epochs"
        )

    def plan(self) -> DataFrame:
        """Return each row's `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and sampled words (`taken`)."""
        plan_df = assign(
            _join_on_source(self._measured, self._quotas),
            copies=_COPY_COUNT_EXPR,
            taken=f"{_COPY_COUNT_EXPR} * size",
        )
        return plan_df.select(
            "doc_id", "source", "size", "source_size", "target", "copies", "taken"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with all input columns, repeating each row by its planned number of copies."""
        joined_df = _join_on_source(
            self._docs.select(F.expr("struct(*) AS row"), "source", *self._measures),
            self._quotas,
        )
        return joined_df.selectExpr(
            "row", f"explode(array_repeat(0, int({_COPY_COUNT_EXPR}))) AS copy"
        ).select("row.*")
