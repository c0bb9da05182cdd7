"""Tests for source mixing against a water-filling reference that uses exact fractions."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketbook.llm import queries
from marketbook.llm.mixing import SourceMix, assign_cyclic_weights
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, has_python_operator


def words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_exact_targets(
    sizes: dict, weights: dict, share: float, max_epochs: float
) -> dict:
    targets = dict.fromkeys(sizes, Fraction(0))
    uncapped_sources = {source for source in sizes if weights.get(source, 0) > 0}
    unallocated = Fraction(share) * sum(sizes.values())
    while unallocated and uncapped_sources:
        budget_per_weight = unallocated / sum(
            weights[source] for source in uncapped_sources
        )
        unallocated = 0
        for source in list(uncapped_sources):
            targets[source] += budget_per_weight * weights[source]
            if (excess := targets[source] - Fraction(max_epochs) * sizes[source]) > 0:
                targets[source], unallocated = (
                    targets[source] - excess,
                    unallocated + excess,
                )
                uncapped_sources.remove(source)
    return {source: float(target) for source, target in targets.items()}


def check_plan(rows: list, weights: dict, share: float, max_epochs: float) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_exact_targets(
        sizes, weights, share, max_epochs
    ).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert all(
            abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )


def make_weights_df(spark, weights: list[tuple]):
    return spark.createDataFrame(weights, "source string, weight double")


@pytest.fixture(scope="module")
def uneven_docs(spark):
    """Build sources that double in size, so that capping one pushes the next over its cap."""
    rng = random.Random(1)
    sources = [f"s{power}" for power in range(9) for _ in range(2**power)]
    rows = [
        (doc_id, "w " * rng.randint(1, 60), source)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


@pytest.mark.parametrize(
    ("share", "max_epochs"),
    [(1.5, 2), (0.3, 3.5), (5, 2)],
    ids=["up", "down", "too much"],
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(
    spark, uneven_docs, share, max_epochs
):
    weights = {f"s{power}": 1 + power % 2 for power in range(9)}
    weights_df = make_weights_df(
        spark, [(source, float(weight)) for source, weight in weights.items()]
    )
    check_plan(
        SourceMix(uneven_docs, weights_df, share, max_epochs).plan().collect(),
        weights,
        share,
        max_epochs,
    )


def test_sampling_depends_on_seed_but_not_on_partitioning(spark, uneven_docs):
    def get_copy_counts(docs, seed: int) -> dict:
        mix = SourceMix(docs, make_weights_df(spark, [("s8", 1.0)]), 0.75, 2, seed)
        rows, [target] = (
            mix.plan().collect(),
            mix.sources().filter("source = 's8'").select("target").first(),
        )
        assert abs(sum(row.taken for row in rows) - target) <= 1
        return {row.doc_id: row.copies for row in rows}

    assert (
        get_copy_counts(uneven_docs, 1)
        == get_copy_counts(uneven_docs.repartition(5), 1)
        != get_copy_counts(uneven_docs, 2)
    )


def test_sample_mix_meets_targets_without_python_udfs(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    result = queries.source_mixing(spark, sample_dir)
    rows = result.collect()
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(
        (doc["doc_id"], words(doc["text"])) for doc in docs
    )
    check_plan(
        rows,
        dict(zip(sorted({doc["source"] for doc in docs}), cycle([3, 1, 2]))),
        1.5,
        2,
    )
    assert not has_python_operator(result)


def test_weights_cycle_over_sources_by_code_point_with_null_last(spark):
    sources = ["", "B", "a", "￿", "😀", None]
    docs = spark.createDataFrame(
        [(source,) for source in sources[::-1] * 2], "source string"
    )
    assert dict(assign_cyclic_weights(docs, (3, 1, 2, 5)).collect()) == dict(
        zip(sources, [3, 1, 2, 5, 3, 1])
    )


def test_handles_edge_case_rows_and_weights_and_preserves_schema(spark, odd_docs):
    source_expr = "CASE WHEN doc_id < 4 THEN 'thin' WHEN doc_id = 4 THEN 'long' WHEN doc_id = 6 THEN 'unweighted' END"
    docs = odd_docs.withColumn("source", F.expr(source_expr))
    weights = [
        ("thin", 1.0),
        ("long", 1.0),
        ("long", 2.0),
        (None, 1.0),
        ("unweighted", float("nan")),
        ("absent", 9.0),
    ]
    mix = SourceMix(docs, make_weights_df(spark, weights), 1.8, 2)
    plan = mix.plan().collect()
    mixed_docs = mix.documents()
    sizes = Counter((doc_id, words(text)) for doc_id, text in EDGE_CASE_ROWS)
    assert Counter((row.doc_id, row.size) for row in plan) == sizes
    check_plan(plan, {"thin": 1, "long": 2, None: 1}, 1.8, 2)
    assert mixed_docs.dtypes == docs.dtypes
    expected = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in mixed_docs.collect()) == expected
        and expected[5] == 4
    )


def test_empty_input_returns_empty_mix(spark):
    docs = make_documents_df(spark, []).withColumn("source", F.lit("a"))
    mix = SourceMix(docs, assign_cyclic_weights(docs, [1]), 1.5, 2)
    assert mix.plan().collect() == mix.documents().collect() == []
