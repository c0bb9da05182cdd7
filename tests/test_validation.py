"""Tests for data quality checks on stored warehouse tables."""

import json

import pytest

from marketbook.plans.refresh import refresh_tables
from marketbook.plans.validate import FAILED_ROWS, validate_warehouse
from marketbook.sources.warehouse import MARKETS
from tests.folders import make_raw_market, write_tables


def test_validation_checks_stored_rows_and_overwrites_previous_failures(
    spark, tmp_path
):
    def run_validation() -> tuple[dict, list]:
        summary = validate_warehouse(spark, warehouse).collect()
        assert len(summary) == 15
        failed_rows = FAILED_ROWS.at(spark, warehouse).read().collect()
        violations = sorted(
            (rule, json.loads(row)["question_id"]) for _, rule, row in failed_rows
        )
        return {row[:2]: row[2:] for row in summary if row.n_failed}, violations

    warehouse = str(tmp_path / "warehouse")
    raw_dir = write_tables(tmp_path / "raw", markets_raw=[make_raw_market("q", {})])
    [valid_row] = refresh_tables(spark, warehouse, raw_dir).markets.collect()
    id_pairs = [("q", None), ("q", None), ("Q", "c"), ("q ", "c"), (None, "d")]
    table = MARKETS.at(spark, warehouse)
    invalid_rows = [
        valid_row.asDict() | {"question_id": question_id, "condition_id": condition_id}
        for question_id, condition_id in id_pairs
    ]
    table.replace(spark.createDataFrame(invalid_rows, table.read().schema))

    expected_failures = {
        "null_key": [None],
        "repeated_key": ["q", "q"],
        "shared_condition": ["Q", "q "],
    }
    assert run_validation() == (
        {("markets", rule): (5, len(ids)) for rule, ids in expected_failures.items()},
        [
            (rule, question_id)
            for rule, ids in expected_failures.items()
            for question_id in ids
        ],
    )
    assert table.read().count() == 5
    refresh_tables(spark, warehouse, raw_dir)
    assert run_validation() == ({}, [])


def test_validation_raises_for_uninitialized_warehouse(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Refresh"):
        validate_warehouse(spark, str(tmp_path))
