"""Assertions and the quality gate on a deliberately broken dimension."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators import assertions, gate

DIM_DDL = ("surrogate_key string, product_id bigint, title string, category string, price decimal(10,2), "
           "currency string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")


def d(s):
    return dt.datetime.fromisoformat(s) if s else None


# Made up for the test: each product breaks one rule.
BROKEN = [
    ("a", 1, "x", "c", 10, "USD", "2024-01-01", "2024-02-01", False),
    ("b", 1, "x", "c", 11, "USD", "2024-02-01", None, True),
    ("c", 2, "x", "c", 10, "USD", "2024-01-01", None, True),
    ("d", 2, "x", "c", 10, "USD", "2024-02-01", None, True),
    ("e", 3, "x", "c", 10, "USD", "2024-01-01", None, False),
    ("f", 4, "x", "c", 0, "JPY", "2024-01-01", None, True),
    ("g", 5, None, None, None, None, "2024-01-01", None, True),
    ("h", 6, "x", "c", 10, "USD", "2024-01-01", "2024-03-01", False),
    ("h", 6, "x", "c", 10, "USD", "2024-01-01", None, True),
    ("i", 7, "x", "c", 10, "USD", "2024-01-01", "2024-04-01", False),
    ("j", 7, "x", "c", 10, "USD", "2024-02-01", "2024-03-01", False),
    ("k", 7, "x", "c", 10, "USD", "2024-03-01", None, True),
]


@pytest.fixture
def broken(spark):
    rows = [(k, p, t, c, None if pr is None else __import__("decimal").Decimal(pr), cur, d(f), d(to), cu)
            for k, p, t, c, pr, cur, f, to, cu in BROKEN]
    return spark.createDataFrame(rows, DIM_DDL)


def test_row_assertions(broken):
    assert [r.surrogate_key for r in assertions.not_null(broken, "title").collect()] == ["g"]
    assert [(r.surrogate_key, r.n_rows) for r in assertions.unique(broken, "surrogate_key").collect()] == [("h", 2)]
    assert [(r.currency, r.n_rows) for r in assertions.accepted_values(broken, "currency",
                                                                       ["USD", "EUR", "GBP", "CAD"]).collect()] == [("JPY", 1)]
    assert [r.surrogate_key for r in assertions.in_range(broken, "price", 0, None, min_inclusive=False).collect()] == ["f"]


def test_single_current_misses_products_without_a_current_row(broken):
    assert [(r.product_id, r.current_count) for r in assertions.single_current(broken).collect()] == [(2, 2)]


def test_overlaps_are_strict_and_list_all_pairs(broken):
    pairs = sorted((r.product_id, r.range1_start, r.range2_start) for r in assertions.no_overlap(broken).collect())
    assert pairs == [(2, d("2024-01-01"), d("2024-02-01")), (7, d("2024-01-01"), d("2024-02-01")),
                     (7, d("2024-01-01"), d("2024-03-01"))]


def test_gate_reports_and_fails_once(broken):
    report = {r.check_name: (r.observed, r.status) for r in gate.quality_gate(broken).collect()}
    assert report["row_count"] == (12, "warning")
    assert report["current_count"] == (7, "pass")
    assert report["history_count"] == (5, "pass")
    assert report["positive_price"] == (2, "error")
    assert report["required_fields"] == (1, "error")
    assert report["duplicate_current"] == (1, "error")
    assert report["closed_has_end"] == (1, "error")
    with pytest.raises(gate.GateFailure, match="4 errors"):
        gate.enforce(gate.quality_gate(broken))


def test_gate_on_an_empty_table(spark, broken):
    report = {r.check_name: (r.observed, r.observed_at, r.status)
              for r in gate.quality_gate(broken.limit(0)).collect()}
    assert report["row_count"][2] == "error"
    assert report["current_count"][2] == "error"
    assert report["freshness"] == (None, None, "pass")


def test_rule_table(spark, broken):
    rules = spark.createDataFrame(
        [(1, "dimension", "title", "not_null", None, None, None, None, "error"),
         (2, "dimension", "currency", "accepted_values", ["USD", "EUR"], None, None, None, "warn"),
         (3, "dimension", "price", "range", None, 0.0, None, False, "error"),
         (4, "dimension", "product_id", "single_current", None, None, None, None, "error"),
         (5, "dimension", "product_id", "no_overlap", None, None, None, None, "error"),
         (6, "dimension", "surrogate_key", "unique", None, None, None, None, "error")],
        "rule_id bigint, table_name string, column_name string, rule string, accepted array<string>, "
        "min_value double, max_value double, min_inclusive boolean, severity string")
    report = {r.rule_id: (r.failures, r.status)
              for r in assertions.run_assertions(spark, {"dimension": broken}, rules).collect()}
    assert report == {1: (1, "fail"), 2: (1, "warn"), 3: (1, "fail"), 4: (1, "fail"), 5: (3, "fail"),
                      6: (1, "fail")}
